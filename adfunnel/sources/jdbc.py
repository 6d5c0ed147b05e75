"""Database connections: partitioned reads and batched appends over JDBC.

The connection URL, driver and credentials come from the caller; a JDBC
driver jar for the database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.schemas import FACT_COLUMNS


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "job",
    query: str | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table, or a subquery the database evaluates, optionally in parallel id ranges.

    ``query`` is sent as an aliased derived table, so the database computes
    it. With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries; rows outside the bounds still land in the first and last
    range, so the split never changes the result.
    """
    source = f"({query}) q" if query else table
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(
            url, source, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=props,
        )
    return spark.read.jdbc(url, source, properties=props)


def load_job_dimension_jdbc(spark: SparkSession, url: str, properties: dict | None = None, **kw) -> DataFrame:
    """The job dimension read afresh over a connection, as ``job_id`` and ``company_id``."""
    return scan_jdbc(spark, url, query="SELECT id AS job_id, company_id FROM job", properties=properties, **kw)


def append_facts_jdbc(
    facts: DataFrame,
    url: str,
    table: str = "events",
    properties: dict | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Append fact rows over a connection in batches of ``batch_size`` rows.

    ``num_partitions`` caps the number of concurrent connections. A retried
    load must not append twice: give the table a unique key on the grain,
    company and ``updated_at``, or delete the load's ``updated_at`` first.
    """
    out = facts.select(*FACT_COLUMNS)
    if num_partitions:
        out = out.coalesce(num_partitions)
    props = {**(properties or {}), "batchsize": str(batch_size)}
    out.write.jdbc(url, table, mode="append", properties=props)


def sink_mark_query(table: str = "events") -> str:
    """The sink mark computed by the database itself."""
    return f"SELECT max(updated_at) AS sink_mark FROM {table}"
