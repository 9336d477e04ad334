"""Jobs over a data folder: each reads its whole table and applies one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.archives import read_archives, write_archives
from marquee.llm.byte_repeats import drop_repeated_bytes
from marquee.llm.chunked_bpe import decode_ids, encode_documents, id_digests
from marquee.llm.curriculum import mix_sources
from marquee.llm.forest import near_vectors
from marquee.llm.inputs import read_table, tokenizer_file
from marquee.llm.neighbours import nearest_vectors
from marquee.llm.quality import labelled_sample, score_quality, train
from marquee.llm.resampling import resample
from marquee.llm.shingle_join import similar_documents
from marquee.llm.token_counts import count_tokens
from marquee.llm.token_files import read_token_files, write_token_files
from marquee.llm.word_repeats import drop_repeated_passages


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes from every document, with its source's target."""
    docs = read_table(spark, folder, "documents", ["doc_id", "source", "text"])
    return mix_sources(docs)


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into packed id files and read every document back from them."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")
    return read_token_files(write_token_files(docs, path))


def bpe_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode all documents with byte-level BPE, decode the ids, and digest both."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    path = ranks or tokenizer_file("byte_bpe_50k.tiktoken")
    return id_digests(decode_ids(encode_documents(docs, path), path))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and list every record as read back."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    return read_archives(write_archives(pages)).drop("payload")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents by a classifier trained on labelled ones."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"])
    return score_quality(docs, train(labelled_sample(docs, labels)))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels."""
    return near_vectors(read_table(spark, folder, "embeddings", ["vec_id", "embedding", "label"]))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the 50-word passages that earlier documents have."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return drop_repeated_passages(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the 400-byte strings that occur more than once."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return drop_repeated_bytes(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents whose three-word shingles are at least 90 % the same."""
    return similar_documents(read_table(spark, folder, "documents", ["doc_id", "text"]))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by likeness to the benchmark texts, and the twentieth drawn by them."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return resample(docs, read_table(spark, folder, "benchmark", ["text"]))


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of all documents, and which exceed a context of 512 tokens."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return count_tokens(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"))
