"""Finding test items inside long documents by sketches of their shingles.

A document contains an item when it holds at least ``percent`` of the item's
distinct five-word shingles (an item of fewer words is a single shingle). Items
are short and documents long, so their similarity says little; what counts is
how much of the item is covered.

Each item is sketched by its smallest hashes, as many as its size demands: a
document that contains the item can miss only a share of its shingles, so it
must hold one of that many. Sizes are thus sketched apart and none is missed.
Documents are scanned once against a bit map of all sketches. Only where one
answers are the document's other shared shingles given out, and joining these
with the items gives the exact containment.

Items and documents without words contain nothing. Repeated rows of an item or
document give the same pair once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.batches import map_batches, saved, texts_of
from adfunnel.llm.shingles import combine, hash_words, shingle_set

WIDTH, PERCENT = 5, 80
MAP_BITS = 24  # a bit map takes 2 MB, whatever the number of items


def item_shingles(items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``item_id``, ``width`` in words, ``size`` of its set, ``shingle`` and whether it is in the sketch."""

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, widths, sizes, shingles, sketched = [], [], [], [], []
            for item, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
                found = shingle_set(text, WIDTH)
                n = len(found)
                ids += [item] * n
                widths += [min(WIDTH, len(text.encode().split()))] * n
                sizes += [n] * n
                shingles.append(found)
                needed = n + -percent * n // 100 + 1
                sketched += [True] * needed + [False] * (n - needed) if n else []
            hashes = np.concatenate(shingles).view(np.int64)
            columns = [pa.array(ids, pa.int64()), pa.array(widths, pa.int32()), pa.array(sizes, pa.int64()), pa.array(hashes), pa.array(sketched, pa.bool_())]
            return pa.RecordBatch.from_arrays(columns, ["item_id", "width", "size", "shingle", "sketched"])

        return step

    return map_batches(items.select("item_id", "text"), start, "item_id long, width int, size long, shingle long, sketched boolean").distinct()


def bit_map(shingles: DataFrame) -> np.ndarray:
    """Which leading ``MAP_BITS`` bits occur among the shingles: a fixed 2**24 bits, gathered as words of 64."""
    slot = F.shiftrightunsigned("shingle", 64 - MAP_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(shingle, {64 - MAP_BITS}) & 63 as int))")
    rows = shingles.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(2**MAP_BITS // 64, np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)


def contained_items(docs: DataFrame, items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every item that a document contains."""
    spark = docs.sparkSession
    wanted = saved(spark, item_shingles(items, percent), "test-items")
    widths = [r.width for r in wanted.select("width").distinct().collect()]  # five at most
    maps = {w: tuple(np.packbits(bit_map(wanted.where(c & (F.col("width") == w)))) for c in (F.col("sketched"), F.lit(True))) for w in widths}
    shared = spark.sparkContext.broadcast(maps)

    def start():
        unpacked = {w: [np.unpackbits(m).astype(bool) for m in pair] for w, pair in shared.value.items()}
        shift = np.uint64(64 - MAP_BITS)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, found = [0], [np.empty(0, np.uint64)]
            for text in texts_of(batch.column(1)):
                words, n = hash_words(text), 0
                for width, (sketches, everything) in unpacked.items():
                    hashes = combine(words, width)
                    slots = hashes >> shift
                    if sketches[slots].any():
                        found.append(np.unique(hashes[everything[slots]]))
                        n += len(found[-1])
                rows.append(n)
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(rows) - 1), rows[1:])))
            return pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "shingle"])

        return step

    held = map_batches(docs.select("doc_id", "text"), start, "doc_id long, shingle long")
    pairs = held.join(wanted, "shingle").groupBy("doc_id", "item_id", "size")
    covered = pairs.agg(F.count_distinct("shingle").alias("n"), F.bool_or("sketched").alias("sketched"))
    return covered.where(F.col("sketched") & (100 * F.col("n") >= percent * F.col("size"))).select("doc_id", "item_id", (F.col("n") / F.col("size")).alias("containment"))
