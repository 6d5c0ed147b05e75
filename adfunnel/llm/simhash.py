"""Grouping near copies by 64-bit fingerprints of their word shingles.

Two fingerprints link when at most two bits differ. Each is placed in a grid by
the number of set bits in each of its 32 segments. These counts differ by no more
than the bits do, so linked fingerprints lie within a Manhattan distance
of two, and then share a grid point that is at most one step from either. This
join leaves the few fingerprints that have any other nearby.

They are compared exactly in the same way, bit for bit: two fingerprints differ in
at most two bits just when some value differs from each in one bit at most. No
value has more than 65 such neighbours, so a large group of near copies neither
makes all its pairs nor fills a task.

An absent text, or one without words, has the fingerprint zero and links like any
other. Equal texts have equal fingerprints. A null ``doc_id`` counts as the smallest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.batches import map_batches, saved
from adfunnel.llm.components import components

WIDTH, SEED = 3, 42
PART = 50_000  # shingles whose bits are counted at once
NO_ID = -(2**63)


def simhash(text: bytes, width: int = WIDTH) -> int:
    """The bits that are set in over half of the shingles' hashes, repeats included, as a signed integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(width, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: len(words) - width].tolist()]
    spans = zip(starts, (ends[width - 1 :] - 1).tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(starts))
    parts = (hashes[i : i + PART].view(np.uint8).reshape(-1, 8) for i in range(0, len(hashes), PART))
    ones = sum(np.unpackbits(p, axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for p in parts)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint of every document."""

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [simhash(t or b"", width) for t in batch.column(1).to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "bits"])

        return step

    return map_batches(docs.select("doc_id", F.col("text").cast("binary")), start, "doc_id long, bits long")


def signed(value: int) -> int:
    return value - 2**64 if value >> 63 else value


def around(classes: DataFrame, value: Column, steps: list[int]) -> DataFrame:
    """``bits`` with ``value`` itself and all values that one of the steps makes of it."""
    flips = F.explode(F.lit([0, *map(signed, steps)]).cast("array<long>")).alias("flip")
    return classes.select("bits", value.alias("value"), flips).select("bits", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))


def grid_points(classes: DataFrame) -> DataFrame:
    """``bits`` with its place in the grid and all places one step away.

    Every pair of bits is a segment and becomes its count of set bits, 0 to 2. A
    step changes the lower bit of the count, or both.
    """
    other, low = F.shiftrightunsigned("bits", 1), F.lit(0x5555555555555555)
    one, two = F.col("bits").bitwiseXOR(other).bitwiseAND(low), F.col("bits").bitwiseAND(other).bitwiseAND(low)
    return around(classes, one.bitwiseOR(F.shiftleft(two, 1)), [step << i for i in range(0, 64, 2) for step in (1, 3)])


def with_company(classes: DataFrame) -> DataFrame:
    """The ``bits``, each given once, that have others within a Manhattan distance of two in the grid."""
    tasks = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = grid_points(classes.repartition(tasks, F.xxhash64("bits")))  # rows multiply here, so few tasks won't do
    shared = placed.groupBy("value").count().where("count > 1").select("value")
    return placed.join(shared, "value", "left_semi").select("bits").distinct()


def links(classes: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all ``bits`` which differ in two bits at most: those around one value are tied to the smallest."""
    near = around(classes, F.col("bits"), [1 << i for i in range(64)])
    groups = near.groupBy("value").agg(F.collect_list("bits").alias("all")).where(F.size("all") > 1)
    return groups.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a <> b").distinct()


def near_copies(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the smallest ``doc_id`` reachable by links, for every document."""
    spark = docs.sparkSession
    found = saved(spark, fingerprints(docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID))), width), "fingerprints")
    classes = found.groupBy("bits").agg(F.min("doc_id").alias("first"))
    groups = components(links(saved(spark, with_company(classes), "near-fingerprints")))
    linked = groups.union(groups.select("b", "b").distinct()).toDF("bits", "component").join(classes, "bits")
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = linked.join(smallest, "component").select("bits", "component_id")
    named = classes.join(linked, "bits", "left").select("bits", F.coalesce("component_id", "first").alias("component_id"))
    named = saved(spark, named, "near-groups")  # a table of its own, so that Spark can split a large group in the join
    given = lambda c: F.nullif(F.col(c), F.lit(NO_ID)).alias(c)
    return found.join(named, "bits").select(given("doc_id"), "bits", given("component_id"))
