"""Every text operator against a plain version of itself, on rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import chunked_bpe, quality, shingle_join, token_files
from marquee.llm.archives import read_archives, write_archives
from marquee.llm.byte_repeats import drop_repeated_bytes
from marquee.llm.curriculum import mix_sources, mixed_documents
from marquee.llm.forest import near_vectors
from marquee.llm.inputs import tokenizer_file
from marquee.llm.neighbours import nearest_vectors
from marquee.llm.packing import bits_for, pack, unpack
from marquee.llm.recompression import leading_symbols
from marquee.llm.repeats import repeated_spans
from marquee.llm.shingle_join import similar_documents
from marquee.llm.token_files import read_token_files, write_token_files
from marquee.llm.word_repeats import drop_repeated_passages, word_sums

KINDS = "doc_id long, text string, source string, spans string"


def words_of(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    some = lambda n: " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 6))) for _ in range(n))
    passage, long = some(90), some(15_000)
    rows = [None, "", " \n", "one", "a b", "ha " * 130, "ha " * 120 + some(30), passage, passage, passage.upper(),
            some(20) + " " + passage + " " + some(9), passage[:-7] + some(2), long, some(40) + "\n" + long[9:]]
    return dict(enumerate(rows + [some(30) for _ in range(10)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # the last column's name also occurs inside the operators
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 4}", "x") for i, t in texts.items()], KINDS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], KINDS)


def test_passages(docs, no_docs, texts):
    first, want = {}, {}
    for i, text in texts.items():
        words = words_of(text)
        gone = [False] * len(words)
        for a in range(len(words) - 49):
            if first.setdefault(tuple(words[a:a + 50]), i) < i:
                gone[a:a + 50] = [True] * 50
        want[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeated_passages(docs).collect()} == want
    assert sum(removed > 0 for _, removed, _ in want.values()) >= 4
    assert drop_repeated_passages(no_docs).count() == 0


def test_bytes(docs, no_docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[a:a + 400] for b in data.values() for a in range(len(b) - 399))
    want = {}
    for i, b in data.items():
        gone = bytearray(len(b))
        for a in range(len(b) - 399):
            if seen[b[a:a + 400]] > 1:
                gone[a:a + 400] = b"\1" * 400
        want[i] = (sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, g in zip(b, gone) if not g))
    got = drop_repeated_bytes(docs).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert drop_repeated_bytes(no_docs).count() == 0


def test_similar_documents(docs, no_docs, texts):
    sets, group = {}, {}
    for i, text in texts.items():
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[a:a + 3]) for a in range(max(1, len(words) - 2))} if words else set()
        group[i] = i
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    for block in (500, 2):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, block=block).collect()}
        assert got == {i: (len(sets[i]), group[i]) for i in texts}
    assert similar_documents(no_docs).count() == 0


def test_token_files_and_bpe_agree_with_the_libraries(docs, no_docs, texts):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coder, start, want = chunked_bpe.encoding(ranks), 0, {}
    for i, text in texts.items():
        ids = np.array([*coder.encode_ordinary(text or ""), 0], dtype="<u4")
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    packed = read_token_files(write_token_files(docs, tokenizer_file("byte_bpe_50k.json")))
    assert {r.doc_id: tuple(r)[1:] for r in packed.collect()} == want
    coded = chunked_bpe.decode_ids(chunked_bpe.encode_documents(docs, ranks, chunk=700, overlap=50), ranks)
    for row in coded.collect():
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == coder.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded).decode() == (texts[row.doc_id] or "")
    assert coded.count() == len(texts)
    assert read_token_files(write_token_files(no_docs, tokenizer_file("byte_bpe_50k.json"))).count() == 0


@pytest.mark.parametrize("vocabulary", [2, 100, 50_257, 1 << 31])
def test_packing_round_trip(vocabulary):
    ids = np.random.default_rng(1).integers(0, vocabulary, 5_000).astype(np.uint32)
    assert (unpack(pack(ids, bits_for(vocabulary)), bits_for(vocabulary))[:5_000] == ids).all()


def test_archives(spark):
    same = "<p>é</p>" * 20
    pages = spark.createDataFrame([(3, "u", same), (1, None, same), (2, "a b", "x"), (4, "u", "x"), (5, "u", None)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r for r in read_archives(write_archives(pages)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None)}
    assert all(r.payload_digest == hashlib.sha256(same.encode()).hexdigest() for r in (got[1], got[3]))
    assert read_archives(write_archives(pages.limit(0))).count() == 0


def test_mix_meets_its_targets(docs, no_docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].target <= 2 * own[0].source_size
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), abs=5)
    assert mixed_documents(docs).columns == docs.columns and mix_sources(no_docs).count() == 0


def test_quality_on_held_out_rows(spark):
    draw = random.Random(3)
    kinds = {1: "alpha beta gamma delta".split(), 0: "win cash now free".split()}
    rows = [(i, " ".join(draw.choices(kinds[i % 2] + ["the", "of"], k=30)), i % 2) for i in range(800)]
    rows.append((9_999, None, None))
    data = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality.train(quality.labelled_sample(data.drop("quality"), data.drop("text")))
    scored = quality.score_quality(data, weights).join(data, "doc_id").collect()
    held = [r for r in scored if r.held_out and r.quality is not None]
    assert len(scored) == 801 and sum(r.predicted == r.quality for r in held) > 0.95 * len(held) > 100


def test_vectors(spark):
    draw = np.random.default_rng(5)
    base = draw.standard_normal((150, 16))
    rows = [(i, (base[i % 150] + 0.1 * draw.standard_normal(16)).tolist(), i % 3) for i in range(600)]
    rows += [(600 + i, rows[i % 4][1], i % 4 % 3) for i in range(40)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None)]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    units = np.float32([r[1] for r in rows]).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    cosines, labels = units @ units.T, np.array([r[2] for r in rows])
    np.fill_diagonal(cosines, 0)
    links = ((cosines >= 0.93) & (labels[:, None] == labels)).sum(axis=1)
    got = {r.vec_id: r for r in near_vectors(data, leaf=100, block=50).collect()}
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum() > 0
    assert all(got[i].n_links == 0 and got[i].kept for i, _, _ in odd)
    near = nearest_vectors(data, F.col("vec_id") % 50 == 0, block=200).collect()
    best = {i: set(np.argsort(-cosines[i])[:5]) for i in range(0, 600, 50)}
    hits = sum(r.vec_id in best[r.query_id] or r.vec_id == 904 for r in near if r.query_id in best)
    assert hits >= 0.9 * 5 * len(best)
    assert near_vectors(data.limit(0)).count() == 0 and nearest_vectors(data.limit(0), F.lit(True)).count() == 0


def test_all_links_of_a_large_tight_group(spark):
    draw = np.random.default_rng(11)
    centre = draw.standard_normal(16)
    tight = centre / np.linalg.norm(centre) + 0.25 / 4 * draw.standard_normal((2_000, 16))
    vectors = np.float32(np.vstack([tight, draw.standard_normal((1_200, 16))]))
    data = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<float>, label int")
    units = vectors.astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.93).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in near_vectors(data, leaf=50, block=500).collect()}
    found = np.array([got[i] for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.999 * links.sum() > 1_000_000


def test_documents_of_one_template_meet_in_small_blocks(spark, monkeypatch):
    draw = random.Random(2)
    some = lambda n: " ".join(f"w{draw.randrange(10 ** 9)}" for _ in range(n))
    template = some(100)
    texts = [f"{template} {some(12)}" for _ in range(300)]
    texts += [f"{text} more" for text in texts[200:220]]
    link_block = shingle_join.link_block

    def small_block(sets, asks, percent):
        assert len(sets) <= 100
        return link_block(sets, asks, percent)

    monkeypatch.setattr(shingle_join, "link_block", small_block)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_documents(docs, block=20).collect()}
    assert got == {i: i - 100 if i >= 300 else i for i in range(320)}


@pytest.mark.parametrize("remove", [drop_repeated_passages, drop_repeated_bytes])
def test_copies_of_a_window_are_not_gathered_in_one_task(docs, remove):
    plan = remove(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Window [" not in plan


def test_a_line_repeated_many_times_takes_few_rows(spark):
    """Texts made up for the test: each holds one line 150 times."""
    line = "so it goes. "
    docs = spark.createDataFrame([(i, f"{i} {line * 150}{i}") for i in range(20)], "doc_id long, text string")
    spans = repeated_spans(docs, 50, word_sums, lambda sums: leading_symbols(sums, 50), True)
    found = {r.doc_id: r.n for r in spans.select("doc_id", F.size("spans").alias("n")).collect()}
    assert sorted(found) == list(range(1, 20)) and max(found.values()) <= 10
    assert {r.doc_id: r.n_removed for r in drop_repeated_passages(docs).collect()} == {i: 450 if i else 0 for i in range(20)}
    # bytes also repeat within a single text
    alone = drop_repeated_bytes(docs.where("doc_id = 7")).first()
    assert (alone.n_bytes, alone.n_removed, alone.n_spans, alone.kept) == (1803, 1801, 1, b"77")


@pytest.mark.parametrize("percent", [60, 80, 90, 100])
def test_similar_pairs_are_missed_as_seldom_at_any_threshold(percent):
    keys = shingle_join.first_shingles(np.arange(1, 50, dtype=np.uint64),
                                       shingle_join.shingle_orders(shingle_join.group_count(percent)))
    assert (1 - (percent / 100) ** shingle_join.TOGETHER) ** len(keys) < 1e-9


def test_remembered_segments_give_the_ids_of_whole_texts(monkeypatch):
    """Odd white space, control characters and special strings, with room for very few segments."""
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_files, "REMEMBERED", 6)
    path, draw = tokenizer_file("byte_bpe_50k.json"), random.Random(5)
    encoder, library = token_files.SegmentEncoder(path), Tokenizer.from_file(path)
    library.encode_special_tokens = True
    parts = [" ", "  ", "\n", "\x85", "　", "\x1c", "\x1f", "​", "a", "it's", "'ll", "é", "한", "12", "...", "<|endoftext|>"]
    for _ in range(300):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
