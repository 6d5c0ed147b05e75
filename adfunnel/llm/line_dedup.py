"""Dropping lines that many documents repeat.

The key of a line is the line without white space at its ends and with A-Z in
lower case. A key of at least ``MIN_CHARS`` characters found in at least
``MIN_DOCS`` documents loses all its lines except those of the document with
the largest ``doc_id`` that holds it.

Only hashes move. They are range-partitioned by key and document and sorted
within each partition, the largest document first, so a stream over the sorted
rows meets the lines to keep before those to drop. A key held by a large share
of all documents spreads over several partitions; each partition reports its
first and last key, and adding these few reports up settles the keys that cross
a border. The result is one compressed bitmap of kept lines per document.

An absent or empty text is one empty line. Rows that share a ``doc_id`` count
as one document; a null ``doc_id`` counts as the smallest one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.batches import map_batches, texts_of
from adfunnel.session import checkpoint_root

MIN_CHARS, MIN_DOCS = 40, 5
WHITE = " \t\n\v\f\r"
NO_ID = np.iinfo(np.int64).min


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """128-bit key hash, document and position of every line that is long enough.

    ``text_key`` tells apart different texts that came under one ``doc_id``.
    """

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            hashes, rows, places = [], [], []
            for row, text in enumerate(texts_of(batch.column(1))):
                for place, line in enumerate(text.split("\n")):
                    if len(line) >= min_chars and len(key := line.strip(WHITE)) >= min_chars:
                        hashes.append(xxhash.xxh3_128_digest(key.encode().lower()))
                        rows.append(row)
                        places.append(place)
            pairs = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
            of = pa.array(rows, pa.int64())
            columns = [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), batch.column(0).take(of), batch.column(2).take(of), pa.array(places, pa.int32())]
            return pa.RecordBatch.from_arrays(columns, ["h1", "h2", "doc_id", "text_key", "line"])

        return step

    texts = docs.select(F.coalesce("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    return map_batches(texts, start, "h1 long, h2 long, doc_id long, text_key long, line int")


def runs(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each run of equal keys, its length, and its number of documents."""
    new_key = np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]
    new_doc = new_key | np.r_[True, docs[1:] != docs[:-1]]
    first = np.flatnonzero(new_key)
    return first, np.diff(np.r_[first, len(keys)]), np.add.reduceat(new_doc.astype(np.int64), first)


def columns_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Keys as rows of two numbers, and the remaining columns."""
    c = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)])
    return c[:, :2], c[:, 2:]


def border_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last key of a partition, with their numbers of documents and largest document."""
    ends: list[list[int]] = []  # h1, h2, documents, largest document, document met last
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, rest = columns_of(batch)
        first, length, n = runs(keys, rest[:, 0])
        for i in {0, len(first) - 1}:
            at, (h1, h2) = first[i], keys[first[i]].tolist()
            last_doc = int(rest[at + length[i] - 1, 0])
            if ends and ends[-1][:2] == [h1, h2]:
                ends[-1][2] += int(n[i]) - (ends[-1][4] == rest[at, 0])
                ends[-1][4] = last_doc
            else:
                ends = [*ends[:1], [h1, h2, int(n[i]), int(rest[at, 0]), last_doc]]
    if ends:
        h1, h2, n, top, _ = zip(*ends, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (h1, h2, n, top)], ["h1", "h2", "n", "top"])


def repeated_lines(batches: Iterator[pa.RecordBatch], crossing: dict[tuple[int, int], tuple[int, int]], min_docs: int) -> Iterator[pa.RecordBatch]:
    """The lines to drop, from sorted rows. Holds back a key's rows only until it has met ``min_docs`` documents."""
    keys, rest = np.empty((0, 2), np.int64), np.empty((0, 3), np.int64)
    settled: tuple[int, int, int] | None = None  # the last key once it is known to be repeated, and its largest document

    def dropped(keys: np.ndarray, rest: np.ndarray, at_end: bool):
        nonlocal settled
        first, length, n = runs(keys, rest[:, 0])
        top, repeated = rest[first, 0].copy(), n >= min_docs
        for i in {0, len(first) - 1}:
            key = tuple(keys[first[i]].tolist())
            if key in crossing:
                total, top[i] = crossing[key]
                repeated[i] = total >= min_docs
            elif settled and settled[:2] == key:
                repeated[i], top[i] = True, settled[2]
        drop = np.repeat(repeated, length) & (rest[:, 0] != np.repeat(top, length))
        wait = 0 if at_end or repeated[-1] or tuple(keys[-1].tolist()) in crossing else length[-1]
        settled = (*keys[-1].tolist(), int(top[-1])) if repeated[-1] else None
        done = len(keys) - wait
        out = rest[:done][drop[:done]]
        return pa.RecordBatch.from_arrays([pa.array(out[:, i]) for i in range(3)], ["doc_id", "text_key", "line"]), keys[done:], rest[done:]

    for batch in batches:
        if batch.num_rows:
            new_keys, new_rest = columns_of(batch)
            found, keys, rest = dropped(np.concatenate([keys, new_keys]), np.concatenate([rest, new_rest]), False)
            yield found
    if len(keys):
        yield dropped(keys, rest, True)[0]


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id``, ``text_key`` and ``kept`` for every document that loses lines.

    ``kept`` is a zlib-compressed bitmap with a set bit for each line to keep, up
    to the last line that goes; all lines after it stay.
    """
    checkpoint_root(docs.sparkSession)
    hashes = line_hashes(docs, min_chars)
    by_doc = [F.col("h1"), F.col("h2"), F.col("doc_id").desc()]
    ordered = hashes.repartitionByRange(*by_doc).sortWithinPartitions(*by_doc).checkpoint()
    crossing: dict[tuple[int, int], tuple[int, int]] = {}
    # At most two rows for each partition.
    for r in ordered.mapInArrow(border_keys, "h1 long, h2 long, n long, top long").collect():
        n, top = crossing.get((r.h1, r.h2), (0, r.top))
        crossing[r.h1, r.h2] = n + r.n, max(top, r.top)
    lines = ordered.mapInArrow(lambda b: repeated_lines(b, crossing, min_docs), "doc_id long, text_key long, line long")

    def start():
        def bitmap(lines: np.ndarray) -> bytes:
            keep = np.ones((lines.max() // 8 + 1) * 8, bool)
            keep[lines] = False
            return zlib.compress(np.packbits(keep).tobytes())

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            maps = [bitmap(np.array(x)) for x in batch.column(2).to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(maps, pa.binary())], ["doc_id", "text_key", "kept"])

        return step

    # One document's lines fit in a row, as its text does.
    per_doc = lines.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))
    return map_batches(per_doc, start, "doc_id long, text_key long, kept binary")


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Every row with its remaining ``text``, ``n_lines`` before and ``n_dropped``; its other columns are in ``doc``."""
    maps = keep_bitmaps(docs, min_chars, min_docs).select(F.struct("doc_id", "text_key").alias("key"), "kept")
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "text")
    key = F.struct(F.coalesce("doc.doc_id", F.lit(int(NO_ID))).alias("doc_id"), F.xxhash64("text").alias("text_key"))
    matched = rows.join(maps, key == F.col("key"), "left").select("doc", "text", "kept")

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts, counts, dropped = [], [], []
            for text, kept in zip(texts_of(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                counts.append(text.count("\n") + 1)
                bits = np.unpackbits(np.frombuffer(zlib.decompress(kept), np.uint8)).tolist() if kept else []
                dropped.append(bits.count(0))
                texts.append("\n".join(compress(text.split("\n"), chain(bits, repeat(1)))) if kept else text)
            columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["doc", "text", "n_lines", "n_dropped"])

        return step

    return map_batches(matched, start, f"doc {rows.schema['doc'].dataType.simpleString()}, text string, n_lines long, n_dropped long")
