"""Hard negatives, target-like samples and token counts against plain versions.  All rows are made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import feature_hashes
from marquee.llm.hard_negatives import hard_negatives, products
from marquee.llm.inputs import tokenizer_file
from marquee.llm.resampling import resample
from marquee.llm.token_counts import count_tokens

EXTRA = "slice long, place long"  # names that also occur inside the operators


@pytest.mark.parametrize("size, reach", [(0, 5), (3, 1), (64, 150), (64, 10 ** 6), (5, 10 ** 12)])
def test_packed_products_are_exact(size, reach):
    draw = np.random.default_rng(size)
    anchors, rows = (draw.integers(-reach, reach, (n, size)).astype(float) for n in (7, 101))
    rows[:3] *= 1e-6 if reach > 10 ** 6 else 1
    rows = np.floor(rows)
    want = [[max(-2 ** 63 + 1, min(2 ** 63 - 1, sum(int(x) * int(y) for x, y in zip(a, r)))) for r in rows]
            for a in anchors]
    assert products(anchors, rows).tolist() == want


def plain_negatives(rows):
    rows = {i: (label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, vector, label in rows}
    score = lambda i, j: sum(x * y for x, y in zip(rows[i][1], rows[j][1]))
    for anchor in (i for i in rows if i % 10 == 0):
        ranked = sorted((i for i in rows if i != anchor), key=lambda i: (-score(anchor, i), i))
        for positive in [i for i in ranked if rows[i][0] == rows[anchor][0]][:5]:
            good = score(anchor, positive)
            below = [i for i in ranked if rows[i][0] != rows[anchor][0]
                     and 30 * good <= 100 * score(anchor, i) <= 90 * good]
            yield from ((anchor, positive, n + 1, i, good, score(anchor, i)) for n, i in enumerate(below[:10]))


def test_hard_negatives(spark):
    draw = np.random.default_rng(4)
    rows = [(i, draw.standard_normal(6).tolist(), int(draw.integers(3)) if i % 3 else 0) for i in range(120)]
    rows += [(200 + i, rows[7][1], i % 2) for i in range(30)] + [(300, [0.0] * 6, 1), (310, [1e6] * 6, 1)]
    odd = [(400, None, 1), (410, [1.0, None], 1), (420, [math.nan] * 6, 1), (430, [math.inf] * 6, 1),
           (440, rows[0][1], None), (450, [1.0], 2), rows[5]]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int") \
        .withColumns({"asks": F.lit("x"), "rank": F.lit("x")})
    got = [tuple(r) for r in hard_negatives(data, F.col("vec_id") % 10 == 0, block=40).collect()]
    assert sorted(got) == sorted(plain_negatives(rows)) and len(got) > 100
    assert hard_negatives(data.limit(0), F.lit(True)).count() == 0


def features(text):
    lower = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(b" ".join(words[i:i + n])) % 10_000
                        for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_sample_towards_a_target(spark, monkeypatch):
    monkeypatch.setattr(feature_hashes, "AT_ONCE", 50)
    draw = random.Random(8)
    kinds = ["The of and to in".split(), ["Élan", "漢字", "x" * 40, "b2b", "it's", "\0"]]
    texts = [" ".join(draw.choices(kinds[0] + kinds[1] * (i % 4 == 0), k=draw.randint(0, 60))) for i in range(200)]
    texts += [None, "", "...", texts[0], "word " * 3_000]
    target = [" ".join(draw.choices(kinds[1], k=30)) for _ in range(20)] + [None]
    docs = spark.createDataFrame([(i, t, i, i) for i, t in enumerate(texts)], f"doc_id long, text string, {EXTRA}")
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in
           resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}

    found = [features(t) for t in texts]
    s, t = (Counter(b for _, buckets in texts for b in buckets) for texts in (found, map(features, target)))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    chance = [int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) for i in range(len(texts))]
    weights = [sum(map(gain, buckets)) for _, buckets in found]
    scores = [w + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))) for w, h in zip(weights, chance)]
    able = sorted((i for i, (words, _) in enumerate(found) if words >= 20), key=lambda i: (-scores[i], i))
    rank = {i: n + 1 for n, i in enumerate(able[:len(able) * 5 // 100])}
    assert got == {i: (len(found[i][1]), weights[i], scores[i], rank.get(i)) for i in range(len(texts))} and rank
    assert resample(docs.limit(0), docs).count() == 0


def test_token_counts_of_chunked_texts(spark):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    draw, path = random.Random(5), tokenizer_file("byte_bpe_50k.json")
    bits = [" ", "  ", "\n", "a", "bc", "don't", "'s", "<|endoftext|>", "<|endof", "text|>", "é", "漢字", "12", "!!"]
    texts = [None, "", "one two"] + ["".join(draw.choices(bits, k=draw.randint(0, 400))) for _ in range(40)]
    # no place to cut, until the chunks are larger than the text
    texts += ["漢" * 1_500, " " * 1_000, "<|endoftext|>" * 90, texts[-1], "a b " * 2_000]
    docs = spark.createDataFrame([(i // 2, t, 1, 1) for i, t in enumerate(texts)], f"doc_id long, text string, {EXTRA}")
    got = count_tokens(docs, path, limit=100, size=300, overlap=60)
    sizes = [(i // 2, len((t or "").encode()), len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False)))
             for i, t in enumerate(texts)]
    assert sorted(tuple(r) for r in got.collect()) == sorted((*row, row[-1] > 100) for row in sizes)
    assert count_tokens(docs.limit(0), path).count() == 0
