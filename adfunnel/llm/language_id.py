"""Language identification that weighs several kinds of evidence together.

For each language the log-probabilities of all evidence add up:

- the text, under a model of byte trigrams per language;
- the language that the page or record declares, which is right in most cases;
- the country or language code in the address, which is a weaker hint;
- the host, whose mix of declared languages is smoothed towards that of its
  domain, and this towards that of the whole corpus.

The models are counted over all rows that declare a two-letter language code, one for every
language with ``LEAST_TEXT`` trigrams, however rare it is among the rows. A text
that fits random bytes better than any language is rejected, and so is one
without three bytes of content; both have a null ``language`` and a
``confidence`` of 0. A text that fits no model keeps a declared language that has
none, since nothing speaks against it. Where there are no models at all, other
texts are neither accepted nor rejected. Other absent evidence is neutral.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.batches import map_batches, saved, texts_of

SLOTS = 2**15  # of trigrams in a language's model, addressed by hash
TEXT_WEIGHT = 50  # trigrams' worth of evidence that a text gives at most, since they depend on each other
DECLARED_RIGHT, ADDRESS_RIGHT = 0.9, 0.6
HOST_PRIOR, DOMAIN_PRIOR = 10.0, 50.0  # rows that the smoothing counts for
LEAST_TEXT = 1_000  # trigrams, about half a page, that a model needs to tell its language from random bytes
COMMON_HOSTS = 1_000  # a host is common if it has at least this part of all rows, so there are no more


def trigram_counts(text: str) -> np.ndarray:
    """Occurrences by slot. Case, digits and runs of white space carry no evidence."""
    b = np.frombuffer(b" ".join(text.encode().lower().translate(None, b"0123456789").split()), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(SLOTS, np.int64)
    h = ((b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]) * np.uint32(0x9E3779B1)
    return np.bincount(h >> np.uint32(17), minlength=SLOTS)


def text_models(rows: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages, and the log-probability of each slot (row) by language (column)."""

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts: dict[str, np.ndarray] = {}
            for text, declared in zip(texts_of(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                counts[declared] = counts.get(declared, 0) + trigram_counts(text)
            at = [np.flatnonzero(c) for c in counts.values()]
            names = pa.array(counts, pa.string()).take(pa.array(np.repeat(np.arange(len(at)), [len(a) for a in at])))
            n = np.concatenate([c[a] for c, a in zip(counts.values(), at, strict=True)])
            return pa.RecordBatch.from_arrays([names, pa.array(np.concatenate(at)), pa.array(n)], ["declared", "slot", "n"])

        return step

    # The two-letter language codes: whatever else rows declare adds no model.
    codes = list(rows.sparkSession.sparkContext._jvm.java.util.Locale.getISOLanguages())
    declared = rows.where(F.col("declared").isin(codes)).select("text", "declared")
    counts = map_batches(declared, start, "declared string, slot long, n long").groupBy("declared", "slot").agg(F.sum("n").alias("n"))
    found = counts.groupBy("declared").agg(F.collect_list("slot").alias("slots"), F.collect_list("n").alias("n"), F.sum("n").alias("total"))
    table = found.where(F.col("total") >= LEAST_TEXT).orderBy("declared").toArrow()
    models = np.full((SLOTS, table.num_rows), 0.05, np.float32)
    for i in range(table.num_rows):
        models[table["slots"][i].values.to_numpy(), i] += table["n"][i].values.to_numpy()
    return table["declared"].to_pylist(), np.log(models / models.sum(axis=0, dtype=np.float64)).astype(np.float32)


def with_likelihoods(rows: DataFrame, models: np.ndarray) -> DataFrame:
    """The evidence without the text, but with its log-likelihoods per language, relative to random bytes."""
    shared = rows.sparkSession.sparkContext.broadcast(models + np.float32(math.log(SLOTS)))

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = []
            for text in texts_of(batch.column(4)):
                counts = trigram_counts(text)
                at, n = np.flatnonzero(counts), counts.sum()
                out.append((counts[at] @ shared.value[at] * (min(n, TEXT_WEIGHT) / n)).tolist() if n else None)
            return pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(out, pa.list_(pa.float64()))], ["id", "declared", "address", "host", "text"])

        return step

    return map_batches(rows.select("id", "declared", "address", "host", "text"), start, "id long, declared string, address string, host string, text array<double>")


def host_priors(rows: DataFrame, languages: list[str]) -> DataFrame:
    """``host``, ``prior``, the smoothed share of each language among its rows, and whether it is ``common``."""
    declared = F.array(*[F.count_if(F.col("declared") == x) for x in languages])
    hosts = rows.where("host is not null").groupBy("host").agg(F.count("*").alias("rows"), declared.alias("n"))
    hosts = hosts.withColumn("domain", F.regexp_extract("host", r"([^.]+\.)?[^.]*$", 0))
    total = lambda n: F.aggregate(n, F.lit(0.0), lambda a, x: a + x)
    sums = F.array(*[F.sum(F.col("n")[i]) for i in range(len(languages))]).alias("n")
    everywhere, all_rows = hosts.agg(sums, F.sum("rows")).first()
    share = F.array(*[F.lit(((x or 0) + 1.0) / (sum(y or 0 for y in everywhere) + len(languages))) for x in everywhere])
    smooth = lambda n, parent, weight: F.zip_with(n, parent, lambda x, p: (x + weight * p) / (total(n) + weight))
    domains = hosts.groupBy("domain").agg(sums).select("domain", smooth(F.col("n"), share, DOMAIN_PRIOR).alias("parent"))
    common = F.col("rows") * COMMON_HOSTS >= (all_rows or 0)
    return hosts.join(domains, "domain").select("host", smooth(F.col("n"), F.col("parent"), HOST_PRIOR).alias("prior"), common.alias("common"))


def with_priors(evidence: DataFrame, priors: DataFrame) -> DataFrame:
    """``evidence`` with the ``prior`` of its host, null without one.

    The priors of common hosts, ``COMMON_HOSTS`` at most, go to every executor, so
    no task gets all rows of a large host. Only the other rows are shuffled.
    """
    common = priors.where("common").select("host", "prior")
    first = evidence.join(F.broadcast(common), "host", "left")
    done = F.col("host").isNull() | F.col("prior").isNotNull()
    rest = first.where(~done).drop("prior").join(priors.where("not common").select("host", "prior"), "host", "left")
    return first.where(done).unionByName(rest)


def identify(rows: DataFrame) -> DataFrame:
    """``id``, ``language``, ``confidence`` and ``accepted`` for every row of ``id``, ``text``, ``declared``, ``address`` and ``host``.

    ``address`` is a language or country code found in the row's address.
    ``accepted`` is null if there was no model to judge the text by.
    """
    languages, models = text_models(rows)
    evidence = saved(rows.sparkSession, with_likelihoods(rows, models), "language-evidence")
    if languages:
        joined = with_priors(evidence, saved(rows.sparkSession, host_priors(evidence, languages), "host-priors"))
    else:
        joined = evidence.withColumn("prior", F.lit(None).cast("array<double>"))
    names = F.lit(languages) if languages else F.array().cast("array<string>")
    wrong = lambda right: math.log((1 - right) / max(1, len(languages) - 1))

    def hint(place: Column, i: Column, right: float) -> Column:
        """``place`` is that of the hinted language, from 1 on; others have no model."""
        return F.when(place > 0, F.when(place == i + 1, math.log(right)).otherwise(wrong(right))).otherwise(0.0)

    def score(text: Column, i: Column) -> Column:
        prior = F.coalesce(F.log(F.get("prior", i)), F.lit(-math.log(max(1, len(languages)))))
        return text + prior + hint(F.col("declared_at"), i, DECLARED_RIGHT) + hint(F.col("address_at"), i, ADDRESS_RIGHT)

    placed = joined.select("id", "declared", "text", "prior", *[F.array_position(names, F.col(c)).alias(f"{c}_at") for c in ("declared", "address")])
    scored = placed.select("id", "declared", "declared_at", "text", F.transform("text", lambda t, i: F.struct(score(t, i).alias("score"), i.alias("i"))).alias("all"))
    best = F.array_max("all")
    certainty = 1 / F.aggregate("all", F.lit(0.0), lambda a, x: a + F.exp(x["score"] - best["score"]))
    fits = F.coalesce(F.array_max("text") > 0, F.lit(False))
    unknown = F.col("text").isNotNull() & (F.col("declared_at") == 0)  # declared, but without a model
    return scored.select(
        "id",
        F.when(fits, F.get(names, best["i"])).when(unknown, F.col("declared")).alias("language"),
        F.when(fits, certainty).when(unknown, DECLARED_RIGHT).otherwise(0.0).alias("confidence"),
        F.when(fits | F.coalesce(unknown, F.lit(False)), True).when(F.col("text").isNull() | F.lit(bool(languages)), False).alias("accepted"),
    )
