"""From raw documents to token ids for training, in five stages.

Every stage reads all that the one before it kept, so the order matters: text in
no known language goes first, then lines that many documents repeat, then near
copies, then documents that contain test items. What is left is encoded.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/path/to/tables")

A stage keeps documents of absent text unless it says otherwise, and rows with a
null ``doc_id`` are never taken out by another document's verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm import bpe_codec, decontamination, jaccard_join, jobs, language_id, line_dedup
from adfunnel.llm.batches import saved

SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
BROADCAST_IDS = 200_000  # ids that are sent to all executors at most, about 2 MB


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but those whose ``doc_id`` is in ``rejected``."""
    rejected = saved(docs.sparkSession, rejected.select("doc_id").distinct(), "rejected")
    if rejected.count() <= BROADCAST_IDS:
        rejected = F.broadcast(rejected)
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text fits no language, empty ones among them. Without any model to judge by, others stay."""
    found = language_id.identify(jobs.document_evidence(docs))
    return without(docs, found.where("not accepted").withColumnRenamed("id", "doc_id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that many documents repeat, but for one document that keeps them."""
    left = line_dedup.without_repeated_lines(docs)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return left.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    found = jaccard_join.similar_documents(docs, SHINGLE_WORDS, SIMILAR_PERCENT)
    return without(docs, found.where("doc_id <> component_id or component_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a test item."""
    return without(docs, decontamination.contained_items(docs, jobs.read(spark, tables_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, their number, and the text they decode to."""
    return bpe_codec.round_trip(docs, jobs.tokenizer_file("word_bpe_49k.json")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``tables_dir``."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
