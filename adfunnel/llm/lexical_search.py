"""Ranked search for the documents that share the most telling terms with a query.

Every document gets a Bloom signature of its terms, in which a term that occurs
often is also entered for two, four, eight ... occurrences. To answer queries, the
signatures of a block of documents are turned into bit slices, a row of documents
for each bit. The slices of a term show all documents that hold it, and a few that
don't. Its weight, summed over a query's terms, bounds every document's score from
above. The best bounds are scored exactly first; then all documents whose bound is
no lower than the last of these scores. So no document is missed.

A term is a run of letters, digits and characters beyond ASCII, A-Z lower-cased.
Its share of the score grows with its occurrences and shrinks with the document's
length and with the number of documents that hold it. All scores are integers.

Repeated rows of a document are ranked one by one, and repeated rows of a query
count once. Absent and empty texts hold nothing, and such queries find nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.batches import map_batches, saved
from adfunnel.llm.shingles import WordHashes

BEST = 10
FIRST_PICKS = 20  # documents per query that are scored to see what score is needed
QUERY_BYTES = 1_000_000  # of query texts that are answered together
BITS_PER_TERM, LEAST_BITS = 12, 512
BLOCK_CELLS = 2**23  # bits of the signatures, and terms of the queries, times the documents that are sliced together
NO_ID = -(2**63)

SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
TO_TERMS = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b" " * len(SEPARATORS) + bytes(range(97, 123)))


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TO_TERMS).split()


@lru_cache(maxsize=1)
def term_hashes() -> WordHashes:
    return WordHashes()


def mixed(hashes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Two further hashes for terms that occur ``2**level`` times."""
    h = (hashes + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h >> np.uint64(32), h & np.uint64(0xFFFFFFFF)


def signature(counts: Counter[bytes]) -> bytes:
    """Bits of all terms; their number is a power of two that fits the number of entries."""
    known = term_hashes()
    if len(known) > 250_000:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, counts), np.uint64, len(counts))
    levels = np.frexp(np.fromiter(counts.values(), np.float64, len(counts)))[1]  # 1 for a single occurrence
    size = max(LEAST_BITS, 2 ** math.ceil(math.log2(BITS_PER_TERM * max(1, int(levels.sum())))))
    bits = np.zeros(size, bool)
    for level in range(levels.max(initial=0)):
        for places in mixed(hashes[levels > level], level):
            bits[places & np.uint64(size - 1)] = True
    return np.packbits(bits).tobytes()


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, number of terms ``n`` with repeats, largest number of occurrences ``most`` and ``signature``."""

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for text in batch.column(1).to_pylist():
                counts = Counter(terms_of(text))
                rows.append((counts.total(), max(counts.values(), default=0), signature(counts)))
            n, most, bits = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(most), pa.array(bits, pa.binary())], ["doc_id", "n", "most", "signature"])

        return step

    return map_batches(docs, start, "doc_id long, n long, most long, signature binary")


def holders(docs: DataFrame, terms: list[bytes]) -> dict[bytes, int]:
    """Number of documents that hold each of the terms."""
    wanted = docs.sparkSession.sparkContext.broadcast(frozenset(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(wanted.value.intersection(terms_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], ["term", "n"])

    return {bytes(r.term): r.n for r in docs.select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}


class Corpus(NamedTuple):
    documents: int  # with terms
    terms: int  # with repeats

    def spread(self, n: int) -> int:
        """How much a document of ``n`` terms is discounted for its length."""
        return 10 + 90 * n * self.documents // max(1, self.terms)

    def weight(self, holding: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))


def gain(times: int, spread: int) -> int:
    """What a weight is multiplied by if its term occurs so many times."""
    return 1_000_000_000 * times // (1000 * times + 8 * spread)


class Queries(NamedTuple):
    terms: list[bytes]  # of all queries
    weights: np.ndarray
    at: list[np.ndarray]  # places of each query's terms


def bounds(signed: list[bytes], n: list[int], most: list[int], corpus: Corpus, queries: Queries, hashes: np.ndarray) -> np.ndarray:
    """An upper bound of the score of each query (row) for each document (column). All signatures are of one size."""
    size = 8 * len(signed[0])
    bits = np.unpackbits(np.frombuffer(b"".join(signed), np.uint8).reshape(len(signed), -1), axis=1)
    slices = np.packbits(bits.T, axis=1)
    spreads = [corpus.spread(k) for k in n]
    kind = np.float32 if max((queries.weights[at].sum() for at in queries.at), default=0) < 2**24 else np.float64  # both exact
    weights = queries.weights.astype(kind)[:, None]
    total, before, held = np.zeros((len(queries.at), len(signed))), np.zeros(len(signed)), None
    for level in range(max(most).bit_length()):
        first, second = (slices[places & np.uint64(size - 1)] for places in mixed(hashes, level))
        held = first & second if held is None else held & first & second
        if not held.any():
            break
        weighted = np.unpackbits(held, axis=1, count=len(signed)) * weights
        gains = np.array([gain(min(m, 2 ** (level + 1) - 1), s) for m, s in zip(most, spreads, strict=True)], np.float64)
        for row, at in zip(total, queries.at, strict=True):
            row += weighted[at].sum(axis=0) * (gains - before)
        before = gains
    return total


def promising(index: DataFrame, corpus: Corpus, queries: Queries, needed: np.ndarray, picks: int | None) -> DataFrame:
    """``doc_id``, ``query`` and ``bound`` where the bound reaches the ``needed`` score; with ``picks``, the best of each block only."""
    shared = index.sparkSession.sparkContext.broadcast((queries, needed))

    def start():
        queries, needed = shared.value
        hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in queries.terms], np.uint64)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, n, most, signed = (c.to_pylist() for c in batch.columns)
            sizes = np.array([len(s) for s in signed])
            docs, found, values = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
            for size in np.unique(sizes).tolist():
                rows, together = np.flatnonzero(sizes == size), max(1, BLOCK_CELLS // max(8 * size, len(hashes)))
                for i in range(0, len(rows), together):
                    part = rows[i : i + together]
                    scores = bounds([signed[k] for k in part], [n[k] for k in part], [most[k] for k in part], corpus, queries, hashes)
                    fits = scores >= needed[:, None]
                    if picks and len(part) > picks:
                        fits &= scores >= np.partition(scores, -picks, axis=1)[:, -picks, None]
                    query, doc = np.nonzero(fits)
                    docs.append(part[doc])
                    found.append(query)
                    values.append(scores[query, doc])
            columns = [pa.array(ids, pa.int64()).take(pa.array(np.concatenate(docs))), pa.array(np.concatenate(found)), pa.array(np.concatenate(values).astype(np.int64))]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "query", "bound"])

        return step

    return map_batches(index, start, "doc_id long, query long, bound long")


def best(rows: DataFrame, by: str, n: int) -> DataFrame:
    """The first ``n`` of each query with their ``rank``, equal ones by ``doc_id``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc(by), "doc_id"))).where(F.col("rank") <= n)


def scores(docs: DataFrame, pairs: DataFrame, corpus: Corpus, queries: Queries) -> DataFrame:
    """``query``, ``doc_id`` and the exact ``score`` for the pairs of a document and a query, if above zero."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)
    asked = saved(docs.sparkSession, pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries")), "search-candidates")

    def start():
        queries = shared.value

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for doc, text, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = Counter(terms_of(text))
                spread = corpus.spread(counts.total())
                for query in wanted:
                    held = ((queries.weights[t], counts[queries.terms[t]]) for t in queries.at[query].tolist())
                    rows.append({"query": query, "doc_id": doc, "score": sum(int(w) * gain(n, spread) for w, n in held if n)})
            return pa.RecordBatch.from_pylist([r for r in rows if r["score"] > 0], pa.schema([(c, pa.int64()) for c in ("query", "doc_id", "score")]))

        return step

    return map_batches(docs.join(asked, "doc_id").select("doc_id", "text", "queries"), start, "query long, doc_id long, score long")


def answer(docs: DataFrame, index: DataFrame, corpus: Corpus, texts: list[bytes], n: int) -> DataFrame:
    """``query``, the place in ``texts``, with the ``rank``, ``doc_id`` and ``score`` of its best documents."""
    own = [sorted(set(terms_of(t))) for t in texts]
    terms = sorted({t for some in own for t in some})
    place, held = {t: i for i, t in enumerate(terms)}, holders(docs, terms)
    weights = np.array([corpus.weight(held.get(t, 0)) for t in terms], np.int64)
    queries = Queries(terms, weights, [np.array([place[t] for t in some], np.int64) for some in own])
    needed = np.ones(len(texts))
    first = best(promising(index, corpus, queries, needed, max(n, FIRST_PICKS)), "bound", max(n, FIRST_PICKS))
    for r in best(scores(docs, first, corpus, queries), "score", n).where(F.col("rank") == n).collect():
        needed[r["query"]] = r["score"]
    return best(scores(docs, promising(index, corpus, queries, needed, None), corpus, queries), "score", n)


def search(docs: DataFrame, items: DataFrame, n: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``n`` best documents for the text of every item.

    Items are answered in blocks of about ``QUERY_BYTES``, so any number will do.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    index = saved(spark, signatures(docs), "signatures")
    corpus = Corpus(*(x or 0 for x in index.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()))
    items = saved(spark, items.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null").distinct(), "search-items")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = None
    for block in range(blocks):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(asked)], "query long, item_id long")
        part = answer(docs, index, corpus, [bytes(r.text) for r in asked], n).join(F.broadcast(names), "query")
        found = part if found is None else found.union(part)
    return found.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
