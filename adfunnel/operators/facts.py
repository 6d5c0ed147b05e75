"""Shaping hourly metrics into fact rows: company, lineage, names, zero counts, order."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.times import ts_lit
from adfunnel.schemas import DEFAULT_SOURCE_LABEL, FACT_COLUMNS, FACT_COUNT_COLUMNS

# Metric names and the fact table's names for them.
FACT_RENAMES = {
    "date": "dates",
    "hour": "hours",
    "click": "clicks",
    "qualified": "qualified_application",
    "unqualified": "disqualified_application",
}


def load_job_dimension(job: DataFrame) -> DataFrame:
    """``id`` as ``job_id`` and ``company_id``; repeated ids stay repeated, no filter."""
    return job.select(F.col("id").alias("job_id"), F.col("company_id"))


def enrich_company(metrics: DataFrame, jobs: DataFrame) -> DataFrame:
    """Left join that adds ``company_id`` by job.

    A metric whose job is unknown keeps one row with null company; a job id
    present k times gives k rows. Spark broadcasts the jobs if they are small.
    """
    joined = metrics.join(jobs, on="job_id", how="left")
    return joined.select(*metrics.columns, "company_id")


def stamp_lineage(df: DataFrame, mark: _dt.datetime | str, label: str = DEFAULT_SOURCE_LABEL) -> DataFrame:
    """Add ``updated_at``, the load's source mark (not the clock), and ``sources``."""
    return df.withColumns({"updated_at": ts_lit(mark), "sources": F.lit(label)})


def rename_fact_columns(df: DataFrame) -> DataFrame:
    """Give hourly metrics the fact table's column names."""
    return df.withColumnsRenamed({k: v for k, v in FACT_RENAMES.items() if k in df.columns})


def fill_zero_counts(df: DataFrame) -> DataFrame:
    """Absent counts become 0; bid measures keep their nulls."""
    return df.fillna(0, subset=FACT_COUNT_COLUMNS)


def finalize_facts(enriched: DataFrame, mark: _dt.datetime | str, label: str = DEFAULT_SOURCE_LABEL) -> DataFrame:
    """Stamp, rename, fill zero counts and project the fifteen fact columns in order."""
    return fill_zero_counts(rename_fact_columns(stamp_lineage(enriched, mark, label))).select(*FACT_COLUMNS)


def preview_facts(facts: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` fact rows ordered by all columns ascending, nulls first: a repeatable sample."""
    return facts.orderBy(*[F.col(c).asc_nulls_first() for c in facts.columns]).limit(n)
