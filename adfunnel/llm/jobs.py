"""Ready-made jobs: each applies one operator to a whole table.

Every job takes ``(spark, tables_dir)``. Tokenizer files are looked up in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.llm import bpe_codec, clustering, decontamination, fingerprints, jaccard_join, language_id, lexical_search, line_dedup, pii, quality, simhash, token_counts, url_filter
from adfunnel.sources.tables import table_path

TOKEN_LIMIT = 4096
GOOD_SCORE = 0.3
URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of every document and a digest of what is left without lines that many documents repeat."""
    left = line_dedup.without_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc.doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counts = token_counts.token_counts(read(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document, counted by kind, with a digest of the basic kinds."""
    found = pii.personal_data(read(spark, tables_dir, "documents"))
    basic = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS],
        sha256(listed(basic)).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every page."""
    return url_filter.judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def round_trip_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    decoded = bpe_codec.round_trip(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(F.col("text")).alias("decoded_sha256"),
    )


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a test item that the document contains."""
    return decontamination.contained_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its shingle set, its group of near copies and its number of links."""
    return jaccard_join.similar_documents(read(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language and confidence of every document; its source takes the place of a host."""
    found = language_id.identify(document_evidence(read(spark, tables_dir, "documents")))
    return found.select(F.col("id").alias("doc_id"), "language", "confidence", "accepted")


def document_evidence(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("address"), F.col("source").alias("host"))


def identify_page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page from its visible text, declared language, address and host."""
    pages = read(spark, tables_dir, "pages")
    hidden = r"(?is)<(script|style)\b.*?</\1>|<[^>]*>"
    host = url_filter.url_host(F.col("url"))
    evidence = pages.select(
        F.col("page_id").alias("id"),
        F.regexp_replace("html", hidden, " ").alias("text"),
        F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1)), F.lit("")).alias("declared"),
        F.nullif(F.coalesce(F.nullif(F.regexp_extract(url_filter.url_path(F.col("url")), "^/([a-z]{2})(/|$)", 1), F.lit("")), F.regexp_extract(host, r"\.([a-z]{2})$", 1)), F.lit("")).alias("address"),
        host.alias("host"),
    )
    return language_id.identify(evidence).select(F.col("id").alias("page_id"), "language", "confidence")


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document. A fifth of them, by hash of the id, is held out of the training."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.train(docs, read(spark, tables_dir, "labels").where(~held_out))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def compare_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose last quarter comes from the next document.

    Also tells how alike the document is to its edited version and to the next document.
    """
    texts = fingerprints.with_next_text(read(spark, tables_dir, "documents"))
    n = F.char_length("text")
    changed = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - changed), F.substring("next", F.lit(1), changed))
    versions = texts.select("doc_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited"), "next")
    sketches = versions.select(
        "doc_id", "n_chars", sha256(F.col("edited")).alias("edited_sha256"),
        *[fingerprints.sketch(fingerprints.digests(F.col(c))).alias(c) for c in ("text", "edited")],
        fingerprints.without_tables(fingerprints.digests(F.col("next"))).alias("next"),
    )
    return sketches.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.fingerprint(F.col("text")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        fingerprints.likeness(F.col("text"), F.col("next")).alias("near_next"),
    )


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, its distance from the centroid, and how tight the cluster and all clusters are."""
    members, clusters = clustering.cluster_vectors(read(spark, tables_dir, "embeddings"))
    listed = sha256(F.array_join(F.col("centroid").cast("array<string>"), ","))
    everywhere = F.try_sum("inertia").over(Window.partitionBy(F.lit(0)))  # over one row for each cluster
    clusters = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), everywhere.alias("inertia"), listed.alias("centroid_sha256"))
    return members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    found = simhash.near_copies(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each test item best, by the terms they share."""
    return lexical_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
