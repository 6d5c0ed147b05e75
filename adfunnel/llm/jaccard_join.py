"""Finding documents whose sets of word n-grams are nearly the same.

Two documents link when their sets of ``WIDTH``-word shingles have a Jaccard
similarity of at least ``percent``. All links are found, without comparing all
pairs:

1. Documents with equal sets form a class; one of them stands for it.
2. The order of all shingles (by hash) is cut into as many fragments as two
   linked sets of a given size can differ in, and a few more. So at least one
   fragment of linked sets is equal, and its digest brings them into one family.
   Common shingles do no harm, since only whole fragments count, and sets that
   share too few fragments to have a link are left out.
3. Within a family the overlap is counted fragment by fragment and summed for
   each pair. Large families are compared block by block in separate tasks.

A document of fewer words is a single shingle; one without words, or without
text, links with nothing. A null ``doc_id`` counts as the smallest id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.batches import map_batches, saved, texts_of
from adfunnel.llm.components import components
from adfunnel.llm.shingles import shingle_set

WIDTH, PERCENT = 4, 85
BLOCK_SHINGLES, BLOCK_DOCS = 4_000_000, 2_000  # of a family's block, about 100 MB of work space
FRAGMENT = 65_536  # shingles whose overlaps are counted at once
FEW = 16  # sets
BROADCAST_ROWS = 300_000  # about 15 MB
NO_ID = int(np.iinfo(np.int64).min)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def set_sizes(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, size ``n`` of its shingle set, and the set's 128-bit digest as ``d1`` and ``d2``."""

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [shingle_set(t, width) for t in texts_of(batch.column(1))]
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), "<i8").reshape(-1, 2)
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1])]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "d1", "d2"])

        return step

    return map_batches(docs, start, "doc_id long, n long, d1 long, d2 long")


def most_differences(n: int, percent: int) -> int:
    """How many shingles can be in one of two linked sets only, if the larger has ``n``."""
    return 2 * n * (100 - percent) // (100 + percent)


def fragment_keys(found: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two linked sets share at least one, and how many each must share.

    ``found`` is sorted. The number stands beside every key it is about.
    """
    n, keys, needs = len(found), [], []
    largest = 100 * n // percent
    level = lambda size: int(np.ceil(np.log2(1.1 * most_differences(size, percent) + 2)))
    # A linked set may be larger and then use finer fragments: give both.
    for bits in range(level(n), level(largest) + 1):
        fragment = found >> np.uint64(64 - bits)
        first = np.flatnonzero(np.r_[True, fragment[1:] != fragment[:-1]])
        digest = np.add.reduceat(mix(found), first)
        keys.append(mix(digest + (fragment[first] + np.uint64(bits << 40)) * np.uint64(0x9E3779B97F4A7C15)))
        # Each difference spoils one fragment at most.
        need = len(first) - min(most_differences(largest, percent), int((2**bits - 2) / 1.1))
        needs.append(np.full(len(first), max(1, need)))
        if need < 1:
            # They could spoil all that are not empty. Of their smallest
            # hashes, so many of each, linked sets share one.
            keys.append(mix(found[: n + -percent * n // 100 + 1]))
            needs.append(np.ones(len(keys[-1]), np.int64))
    return np.concatenate(keys), np.concatenate(needs)


def shared_fragments(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``key``, ``node`` and ``need`` of every fragment that several sets have; a node is a set's digest."""

    def start():
        given: set[int] = set()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys, nodes, needs = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in texts_of(batch.column(1)):
                found = shingle_set(text, width)
                node = int(np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), "<i8")[0])
                if len(found) and node not in given:  # copies within a task share their keys
                    given.add(node)
                    for values, all_values in zip(fragment_keys(found, percent), (keys, needs), strict=True):
                        all_values.append(values)
                    nodes.append(np.full(len(keys[-1]), node))
            columns = [np.concatenate(keys).view(np.int64), np.concatenate(nodes), np.concatenate(needs).astype(np.int32)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "node", "need"])

        return step

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From rows sorted by key and node: those whose key has several nodes. The last row waits for the next batch."""
        rest, before = None, None
        for batch in chain(batches, [None]):
            if batch is not None and not batch.num_rows:
                continue
            parts = [b for b in (rest, batch) if b is not None]
            if not parts:
                return
            rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            key, node = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            same = np.r_[key[0] == before, key[1:] == key[:-1]]
            copy = np.r_[False, (key[1:] == key[:-1]) & (node[1:] == node[:-1])]
            keep = (same | np.r_[same[1:], False]) & ~copy
            done = len(key) - (batch is not None)
            yield rows.slice(0, done).filter(pa.array(keep[:done]))
            before, rest = key[done - 1] if done else before, rows.slice(done) if batch is not None else None

    keyed = map_batches(docs, start, "key long, node long, need int")
    return keyed.repartition("key").sortWithinPartitions("key", "node").mapInArrow(repeated, "key long, node long, need int")


def family_edges(shared: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that join sets with a fragment in common, as far as they can be linked.

    A set that shares fewer fragments than a link takes, with whatever others, has
    no link. Without such sets more fragments stand alone, so this is done twice.
    """
    for _ in range(2):
        able = shared.groupBy("node", "need").count().where("count >= need").select("node").distinct()
        left = shared.select("key", "node", "need").join(able, "node", "left_semi")
        several = left.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
        shared = saved(shared.sparkSession, left.join(several.select("key", "low"), "key"), "shared-fragments")
    return shared.select(F.col("node").alias("a"), F.col("low").alias("b"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection for every pair of sets, summed over fragments of the shingle order."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    holders = np.diff(np.r_[first, len(values)])
    total = np.zeros((len(sets), len(sets)), np.float32)
    for i in range(0, len(first), FRAGMENT):
        count_overlaps(owner, first[i : i + FRAGMENT], holders[i : i + FRAGMENT], total)
    return total + total.T


def count_overlaps(owner: np.ndarray, first: np.ndarray, holders: np.ndarray, total: np.ndarray) -> None:
    """Add half of each pair's overlap in one fragment to ``total``.

    A shingle held by few sets adds its pairs one by one, the others are
    counted by a product of matrices.
    """
    for k in range(2, FEW + 1):
        sets = owner[first[holders == k][:, None] + np.arange(k)]
        for gap in range(1, k) if len(sets) else ():
            np.add.at(total, (sets[:, :-gap].ravel(), sets[:, gap:].ravel()), 1)
    common = holders > FEW
    if common.any():
        n = holders[common]
        entries = np.repeat(first[common] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        part = np.zeros((len(total), len(n)), np.float32)
        part[owner[entries], np.repeat(np.arange(len(n)), n)] = 1
        total += (part @ part.T) / 2


def linked(texts: list[str], ids: np.ndarray, copies: np.ndarray, sides: np.ndarray | None, guests: np.ndarray, width: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set of one group: the smallest id it reaches there, and its number of links.

    ``sides`` tells two blocks apart, of which one may be empty; then only links
    between them count. ``guests`` are compared with each other in another group.
    """
    sets = [shingle_set(t, width) for t in texts]
    sizes = np.array([len(s) for s in sets])
    both = overlaps(sets)
    link = 100 * both >= percent * (sizes[:, None] + sizes - both)
    np.fill_diagonal(link, False)
    link &= ~(guests[:, None] & guests)
    if sides is not None:
        link &= sides[:, None] != sides
    low = ids.copy()
    while True:
        lower = np.minimum(low, np.where(link, low, np.iinfo(np.int64).max).min(axis=1))
        if (lower == low).all():
            return low, link @ copies
        low = lower


def compare_families(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal ``family``, ``size_class``, ``i`` and ``j``."""

    def answer(rows: pa.Table) -> pa.RecordBatch:
        ids = rows["doc_id"].to_numpy()
        sides = np.array(rows["side"]) if rows["i"][0] != rows["j"][0] else None
        low, links = linked(texts_of(rows["text"]), ids, rows["copies"].to_numpy(), sides, np.array(rows["guest"]), width, percent)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(low), pa.array(links.astype(np.int64))], ["a", "b", "links"])

    held: list[pa.RecordBatch] = []
    group = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.column_stack([batch.column(i).to_numpy() for i in range(4)])
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(key)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if held and key[a].tolist() != group:
                yield answer(pa.Table.from_batches(held))
                held = []
            group = key[a].tolist()
            held.append(batch.slice(a, b - a))
    if held:
        yield answer(pa.Table.from_batches(held))


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable by links, itself
    included; ``n_links`` counts the documents it links with.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    sets = saved(spark, set_sizes(texts, width), "shingle-sets")
    classes = sets.where("n > 0").groupBy("d1", "d2", "n").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    families = components(family_edges(saved(spark, shared_fragments(texts, width, percent), "shared-fragments")))
    families = families.union(families.select("b", "b").distinct()).toDF("d1", "family")

    # Linked sets are of the same or of neighbouring size classes, so each class
    # is compared with itself and, as guests, the sets of the class below.
    size_class = F.floor(F.log("n") / (1.001 * math.log(100 / percent)))
    members = classes.join(families, "d1").withColumn("own", size_class)
    members = members.withColumn("size_class", F.explode(F.array("own", F.col("own") + 1)))
    members = saved(spark, members.select("family", "size_class", F.col("first").alias("doc_id"), "copies", "n", (F.col("own") < F.col("size_class")).alias("guest")), "family-members")

    # Large groups are dealt to blocks, and each pair of blocks is a task's work.
    group = ["family", "size_class"]
    blocks = F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCS)).cast("int")
    sizes = members.groupBy(*group).agg(blocks.alias("blocks"), F.count("*").alias("m"), F.bool_and("guest").alias("idle")).where("m > 1 and not idle").drop("m", "idle")
    members = members.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).drop("n")
    members = saved(spark, members, "family-members")
    # Few members go to every executor, so the texts of all others need not move.
    members = F.broadcast(members) if members.count() <= BROADCAST_ROWS else members
    with_text = texts.join(members, "doc_id").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pair = [F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")]
    dealt = with_text.select(*group, *pair, "doc_id", "copies", (F.col("block") > F.col("other")).alias("side"), "guest", "text")
    key = [*group, "i", "j"]
    compared = dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(lambda b: compare_families(b, width, percent), "a long, b long, links long")
    links = saved(spark, compared, "links")

    component = components(links.select("a", "b")).select(F.col("a").alias("first"), F.col("b").alias("component"))
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    classes = classes.join(component, "first", "left").join(counts, "first", "left")
    found = sets.join(classes, ["d1", "d2", "n"], "left")
    given = lambda c: F.nullif(c, F.lit(NO_ID))
    return found.select(
        given(F.col("doc_id")).alias("doc_id"),
        F.col("n").alias("n_shingles"),
        given(F.coalesce("component", "first", "doc_id")).alias("component_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
    )
