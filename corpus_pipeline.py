"""From raw documents to token ids: five stages, each written before the next reads it.

1. quality: documents that the quality classifier rejects leave.
2. near_copies: one document of each group of similar ones stays.
3. passages: long passages that an earlier document has are cut out.
4. mixture: sources are mixed to their target weights, in training order.
5. tokens: texts become token ids, with a digest of what the ids decode to.

A run costs one written copy of the documents for each stage; a stage that
fails can be repeated from the copy before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.chunked_bpe import decode_ids, encode_documents, id_digests
from marquee.llm.curriculum import mixed_documents
from marquee.llm.inputs import join_found, read_table, saved, tokenizer_file
from marquee.llm.quality import labelled_sample, score_quality, train
from marquee.llm.shingle_join import one_of_each_group
from marquee.llm.word_repeats import without_repeated_passages

SIMILAR_PERCENT = 80
SIMILAR_WORDS = 5


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier trained on the folder's labels rejects."""
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"])
    scores = score_quality(docs, train(labelled_sample(docs, labels)))
    return join_found(docs, scores.where("predicted = 0").select("doc_id"), "left_anti").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares most five-word shingles."""
    return one_of_each_group(docs, SIMILAR_PERCENT, SIMILAR_WORDS)


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of 50 words or more that an earlier document has."""
    return without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every source's documents as often as its target weight asks."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return id_digests(decode_ids(encode_documents(docs, ranks), ranks), keep_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("passages", cut_passages),
    ("mixture", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return what the last one wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
