"""Judging URLs by rules and, where none applies, by two character models.

The rules name hosts and paths to allow or block; the longest that fits wins.
The URLs they judge are examples for two Markov models over characters, one of
accepted and one of rejected URLs. Each predicts a character from up to
``ORDER`` characters before it and falls back smoothly on shorter contexts. The
difference of their log-likelihoods per character decides the other URLs. A
fifth of the examples is kept out of the models; it sets the threshold that
errs least, with both kinds weighted alike.

Counts live in a Spark table with a row for each distinct gram, so the models
grow with the URLs they have seen. URLs are scored in bundles: each looks up only
the grams that occur in it, so no task holds the whole table. An absent URL, or one without ``://``,
has an empty host and path and is judged by the models. Without examples of
both kinds every URL is allowed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.batches import map_batches, saved, texts_of

ORDER = 5
BUNDLE_BITS = 10  # a bundle has up to 2**BUNDLE_BITS URLs
PRIOR = 2.0  # weight of the shorter context's prediction, in characters seen
STEP, REACH = 0.01, 10.0  # width and range of the score bins that set the threshold
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str  # "allow" or "block"
    host: str  # fits itself and all its subdomains
    path: str  # fits paths that start with it

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Name and verdict of the longest fitting rule, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.name)):  # the longest comes outermost
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def grams(url: str) -> np.ndarray:
    """Keys of each character with its contexts, and of the contexts alone: a row per order, a column per character."""
    codes = np.frombuffer(("\n" * ORDER + url).encode("utf-32-le"), "<u4").astype(np.uint64)
    n = len(codes) - ORDER
    found = np.empty((2, ORDER + 1, n), np.uint64)
    h = np.full(n, 0x9E3779B97F4A7C15, np.uint64)
    for k in range(ORDER + 1):
        if k:
            h = (h ^ codes[ORDER - k : len(codes) - k]) * np.uint64(0xBF58476D1CE4E5B9)
            h ^= h >> np.uint64(31)
        found[0, k], found[1, k] = (h ^ (codes[ORDER:] << np.uint64(20))) * np.uint64(0x94D049BB133111EB), h * np.uint64(0x2545F4914F6CDD1D)
    return found.view(np.int64)


def count_grams(examples: DataFrame) -> DataFrame:
    """Every ``gram`` with its number of occurrences in ``rejected`` and in ``accepted`` URLs."""

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [grams(u).ravel() for u in texts_of(batch.column(0))]
            accepted = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(bool), [len(f) for f in found])
            keys, at = np.unique(np.concatenate(found), return_inverse=True)
            n = [np.bincount(at[accepted == kind], minlength=len(keys)) for kind in (False, True)]
            return pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, n)], ["gram", "rejected", "accepted"])

        return step

    found = map_batches(examples.select("url", "accepted"), start, "gram long, rejected long, accepted long")
    return found.groupBy("gram").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted"))


def score(url: str, known: np.ndarray, counts: np.ndarray) -> float:
    """Log-likelihood per character as an accepted URL, less that as a rejected one.

    ``counts`` has a column for each of the sorted keys in ``known``, the last of which is no gram's.
    """
    if not url:
        return 0.0
    keys = grams(url)
    at = np.searchsorted(known[:-1], keys)
    with_next, context = np.where(known[at] == keys, counts[:, at], 0).swapaxes(0, 1)
    p = np.full((2, keys.shape[2]), 1 / 256)
    for k in range(ORDER + 1):
        p = (with_next[:, k] + PRIOR * p) / (context[:, k] + PRIOR)
    return float(np.diff(np.log(p), axis=0).mean())


def with_scores(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """``urls`` with a column ``score``. Those of equal ``bundle`` are scored together."""

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            bundles, texts = batch.column(0).to_numpy(), texts_of(batch.column(1))
            found = {b: np.unique(np.concatenate([grams(texts[i]).ravel() for i in np.flatnonzero(bundles == b)])) for b in np.unique(bundles)}
            owners = np.repeat(list(found), [len(f) for f in found.values()])
            return pa.RecordBatch.from_arrays([pa.array(owners), pa.array(np.concatenate(list(found.values())))], ["bundle", "gram"])

        return step

    def answer(asked: pa.Table, found: pa.Table) -> pa.Table:
        keys = found["gram"].to_numpy()
        order = np.argsort(keys)
        known = np.append(keys[order], 0)
        n = np.array([np.append(found[c].to_numpy()[order], 0) for c in ("rejected", "accepted")])
        return asked.append_column("score", pa.array([score(u, known, n) for u in texts_of(asked["url"])], pa.float64()))

    found = map_batches(urls.select("bundle", "url"), start, "bundle long, gram long").join(counts, "gram")
    schema = ", ".join(f"`{c}` {t}" for c, t in urls.dtypes) + ", score double"
    return urls.groupBy("bundle").cogroup(found.groupBy("bundle")).applyInArrow(answer, schema)


def threshold(held_out: DataFrame) -> float:
    """The score from which on URLs are accepted with the fewest errors, each kind in proportion."""
    bins = F.round(F.least(F.greatest("score", F.lit(-REACH)), F.lit(REACH)) / STEP).cast("int").alias("bin")
    rows = held_out.groupBy(bins, "accepted").count().toArrow()
    half = round(REACH / STEP)
    seen = np.zeros((2, 2 * half + 1))
    seen[rows["accepted"].to_numpy(zero_copy_only=False).astype(int), rows["bin"].to_numpy() + half] = rows["count"].to_numpy()
    if not seen.sum(axis=1).all():
        return 0.0
    share = seen / seen.sum(axis=1, keepdims=True)
    missed = np.concatenate([[0.0], np.cumsum(share[1])]) + 1 - np.concatenate([[0.0], np.cumsum(share[0])])
    best = np.flatnonzero(missed <= missed.min() + 1e-12)
    return float((best[np.argmin(np.abs(best - half))] - half - 0.5) * STEP)


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that applies and the ``verdict`` for every page."""
    rule = best_rule(url_host(F.col("url")), url_path(F.col("url")), rules)
    kept_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    bundle = F.shiftright(F.monotonically_increasing_id(), BUNDLE_BITS)
    urls = pages.select("page_id", "url", rule.alias("r"), kept_out.alias("kept_out"), bundle.alias("bundle"))
    urls = saved(pages.sparkSession, urls.select("page_id", "url", "r.rule", (F.col("r.verdict") == "allow").alias("accepted"), "kept_out", "bundle"), "urls")
    counts = saved(pages.sparkSession, count_grams(urls.where("rule is not null and not kept_out")), "url-grams")
    if all(counts.agg(F.sum("rejected"), F.sum("accepted")).first()):
        scored = saved(pages.sparkSession, with_scores(urls.where("rule is null or kept_out"), counts), "url-scores")
        least = threshold(scored.where("rule is not null"))
        others = scored.where("rule is null").withColumn("accepted", F.col("score") >= least).drop("score")
    else:
        others = urls.where("rule is null").withColumn("accepted", F.lit(True))
    verdict = F.when(F.col("accepted"), "allow").otherwise("block")
    return urls.where("rule is not null").unionByName(others).select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule", verdict.alias("verdict"))
