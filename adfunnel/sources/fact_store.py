"""The fact table as a Parquet folder that many small loads fill.

Every write is a *run* with a folder of its own, ``<root>/run=<run>/dates=<day>``.
It takes effect by one empty file in ``<root>/_runs/<generation>``, whose name says
what the run did. Until then no reader sees its rows, so a write that stops halfway
leaves the table as it was. What a poll needs to know is in the names of these
files, and reading it starts no Spark job.

- ``load`` holds the rows of one load window and ``again`` those of a rerun, which
  replaces the rows that carry the same mark (``updated_at``).
- ``add`` holds rows of any loads: an import, a repair, a batch of a stream.
- ``mark`` holds no rows, only a mark.

``compact`` writes the rows of many small runs into few files and starts a new
generation, which readers switch to at once. Folders of earlier generations are
no longer read; ``replaced_folders`` names them for the table's retention policy.
One writer at a time may change a table, while any number read it.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.schemas import FACT_COLUMNS, FACT_SCHEMA
from adfunnel.sources import files

RUN_COLUMN = "run"
STORE_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField(RUN_COLUMN, T.StringType(), True)])
FIRST_GENERATION, NO_MARK = "0", "0"
LOADS = ("load", "again")
COMPACTED, REBUILT, BATCH, REPAIR = "compacted", "rebuilt", "batch", "repair"
MARK_FORMAT, BEGAN_FORMAT = "%Y%m%d%H%M%S", "%Y%m%d%H%M%S%f"
LOAD_TIMES = "updated_at timestamp, ran_at timestamp"


class Run(NamedTuple):
    """One write. Runs take effect in the order in which they ``began``."""

    began: str
    kind: str
    lo: str
    hi: str
    name: str

    @property
    def window(self) -> tuple[_dt.datetime, _dt.datetime]:
        return from_mark(self.lo), from_mark(self.hi)

    @property
    def began_text(self) -> str:
        return _dt.datetime.strptime(self.began, BEGAN_FORMAT).isoformat(" ")


class History(NamedTuple):
    """What happened in a generation: finished runs, and those that were started and not finished since."""

    generation: str
    done: list[Run]
    open: list[Run]


def now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def to_mark(t: _dt.datetime | None) -> str:
    return t.strftime(MARK_FORMAT) if t else NO_MARK


def from_mark(mark: str) -> _dt.datetime | None:
    return None if mark == NO_MARK else _dt.datetime.strptime(mark, MARK_FORMAT)


def _record(spark: SparkSession, root: str, generation: str, run: Run, state: str) -> None:
    files.touch(spark, f"{root}/_runs/{generation}/{'.'.join(run)}.{state}")


def _recorded(spark: SparkSession, root: str, generation: str, state: str) -> list[Run]:
    return sorted(Run(*n.split(".")[:-1]) for n in files.names(spark, f"{root}/_runs/{generation}") if n.endswith(f".{state}"))


def history(spark: SparkSession, root: str) -> History:
    """The current generation. A later one counts once the run that it is named after has finished."""
    for generation in [*sorted(files.names(spark, f"{root}/_runs"), reverse=True), FIRST_GENERATION]:
        done = _recorded(spark, root, generation, "done")
        if generation == FIRST_GENERATION or any(r.began == generation for r in done):
            finished = {(r.lo, r.hi): r.began for r in done}
            started = _recorded(spark, root, generation, "started")
            left = {(r.lo, r.hi): r for r in started if finished.get((r.lo, r.hi), "") < r.began}
            return History(generation, done, sorted(left.values(), key=lambda r: r.hi))
    raise AssertionError("the first generation always counts")


def start(spark: SparkSession, root: str, kind: str, lo: _dt.datetime | None, hi: _dt.datetime | None, name: str = "facts") -> Run:
    """Record a window before its rows are written, so that a stopped load is found and redone."""
    run = Run(now().strftime(BEGAN_FORMAT), kind, to_mark(lo), to_mark(hi), name)
    if kind in LOADS:
        _record(spark, root, history(spark, root).generation, run, "started")
    return run


def write_rows(facts: DataFrame, root: str, run: Run, max_records_per_file: int = 5_000_000) -> None:
    """Write a run's rows, partitioned by ``dates``. They can't be seen before ``finish``."""
    writer = facts.select(*FACT_COLUMNS).write.option("maxRecordsPerFile", max_records_per_file)
    writer.partitionBy("dates").parquet(f"{root}/{RUN_COLUMN}={run.began}")


def finish(spark: SparkSession, root: str, run: Run, replace_all: bool = False) -> None:
    """Let a run take effect, beside the others or instead of the whole table."""
    _record(spark, root, run.began if replace_all else history(spark, root).generation, run, "done")


def live_runs(done: list[Run]) -> list[Run]:
    """The runs with rows, without loads that were rerun."""
    latest = {r.hi: r for r in done if r.kind in LOADS}
    return [r for r in done if r.kind == "add" or latest.get(r.hi) == r]


def read_runs(spark: SparkSession, root: str, runs: list[Run], done: list[Run]) -> DataFrame:
    """The rows of ``runs`` that no later rerun among ``done`` has replaced."""
    if not runs:
        return spark.createDataFrame([], FACT_SCHEMA)
    rows = spark.read.schema(STORE_SCHEMA).option("basePath", root).parquet(*[f"{root}/{RUN_COLUMN}={r.began}" for r in runs])
    reruns = {r.hi: r.began for r in done if r.kind == "again"}
    if reruns:
        # One short row for each rerun since the table was last compacted.
        table = spark.createDataFrame(list(reruns.items()), "_mark string, _began string")
        rows = rows.withColumn("_mark", F.date_format("updated_at", "yyyyMMddHHmmss")).join(table, "_mark", "left")
        rows = rows.where(F.col("_began").isNull() | (F.col(RUN_COLUMN) >= F.col("_began")))
    return rows.select(*FACT_COLUMNS)


def read_fact_store(spark: SparkSession, root: str) -> DataFrame:
    """The fact table's fifteen columns; empty when nothing was written yet."""
    done = history(spark, root).done
    return read_runs(spark, root, live_runs(done), done)


def read_load(spark: SparkSession, root: str, mark: _dt.datetime) -> DataFrame:
    """The rows that the latest load with this mark wrote."""
    done = history(spark, root).done
    return read_runs(spark, root, [r for r in live_runs(done) if r.kind in LOADS and r.hi == to_mark(mark)], [])


def newest_mark(spark: SparkSession, root: str) -> _dt.datetime | None:
    """The newest mark of all loads, also of those that found no rows."""
    return from_mark(max((r.hi for r in history(spark, root).done), default=NO_MARK))


def newest_marks(spark: SparkSession, root: str, before: _dt.datetime | None = None) -> list[_dt.datetime]:
    """The two newest marks, newest first; with ``before``, of those smaller than it."""
    done = history(spark, root).done
    column = read_runs(spark, root, [r for r in live_runs(done) if r.kind == "add"], done).select(F.date_format("updated_at", "yyyyMMddHHmmss").alias("mark"))
    older = lambda marks: sorted({m for m in marks if m and m != NO_MARK and (before is None or m < to_mark(before))}, reverse=True)[:2]
    stored = column.where(F.col("mark") < to_mark(before)) if before else column
    found = [r.mark for r in stored.distinct().orderBy(F.desc("mark")).limit(2).collect()]
    return [from_mark(m) for m in older([*found, *(r.hi for r in done if r.kind != "add")])]


def replace_store(facts: DataFrame, root: str, lo: _dt.datetime, hi: _dt.datetime) -> None:
    """Replace the whole table with one load's rows, the events in ``(lo, hi]``. Until the end the old table is read."""
    spark = facts.sparkSession
    run = Run(now().strftime(BEGAN_FORMAT), "load", to_mark(lo), to_mark(hi), REBUILT)
    write_rows(facts, root, run)
    finish(spark, root, run, replace_all=True)


def import_fact_rows(facts: DataFrame, root: str) -> None:
    """Add fact rows that another system wrote. Each belongs to the load that its ``updated_at`` names."""
    spark = facts.sparkSession
    newest = facts.agg(F.date_format(F.max("updated_at"), "yyyyMMddHHmmss")).first()[0]
    run = start(spark, root, "add", None, from_mark(newest or NO_MARK), "import")
    write_rows(facts.hint("rebalance", F.col("dates")), root, run)
    finish(spark, root, run)


def continue_from(spark: SparkSession, root: str, mark: _dt.datetime) -> None:
    """Begin a table whose loads go on after ``mark``, while earlier rows stay where they are."""
    finish(spark, root, start(spark, root, "mark", None, mark))


def load_times(spark: SparkSession, root: str) -> DataFrame:
    """``updated_at`` of every load and ``ran_at``: events that landed until then are counted.

    A load of another system is taken to have run at its mark, to the end of that second.
    """
    past = history(spark, root)
    own = [(str(r.window[1]), r.began_text) for r in past.done if r.kind in LOADS]
    times = spark.createDataFrame(own, "mark string, began string").select(F.to_timestamp("mark"), F.to_timestamp("began"))
    if files.names(spark, f"{root}/_load_times/{past.generation}"):
        # Runs since then are later, and so is the time of a load that was rerun.
        times = times.union(spark.read.schema(LOAD_TIMES).parquet(f"{root}/_load_times/{past.generation}"))
    marks = read_fact_store(spark, root).where("updated_at is not null").select("updated_at", F.lit(None).cast("timestamp").alias("ran_at"))
    times = marks.distinct().union(times).groupBy("updated_at").agg(F.max("ran_at").alias("ran_at"))
    repaired = max((r.began_text for r in past.done if r.name == REPAIR), default=None)
    ran = F.coalesce("ran_at", F.col("updated_at") + F.expr("interval 999999 microseconds"))
    return times.select("updated_at", (F.greatest(ran, F.to_timestamp(F.lit(repaired))) if repaired else ran).alias("ran_at"))


def compact(spark: SparkSession, root: str, everything: bool = False) -> bool:
    """Rewrite the rows of small runs in few files; True if there was anything to do.

    Runs that were compacted before, and reruns of their loads, stay as they are, so
    the work grows with what was added. ``everything`` rewrites these as well. Rows
    and marks stay the same, and every load can still be rerun. If it stops midway,
    the table is read as before.
    """
    past = history(spark, root)
    live = live_runs(past.done)
    kept = [] if everything else [r for r in live if r.name == COMPACTED or r.kind == "again"]
    merged = [r for r in live if r not in kept]
    if len(merged) < 2:
        return False
    newest = max(r.hi for r in past.done)
    run = Run(now().strftime(BEGAN_FORMAT), "add", NO_MARK, newest, COMPACTED)
    write_rows(read_runs(spark, root, merged, past.done).hint("rebalance", F.col("dates")), root, run)
    load_times(spark, root).write.parquet(f"{root}/_load_times/{run.began}")
    if history(spark, root) != past:
        raise RuntimeError("the fact table changed while it was compacted; it stays as it was")
    # A stream may repeat its last batch, which must still be known.
    batches = [r._replace(kind="mark") for r in merged if r.name.startswith(BATCH)][-1:]
    for r in [*kept, *batches]:
        _record(spark, root, run.began, r, "done")
    for r in past.open:
        _record(spark, root, run.began, r, "started")
    finish(spark, root, run, replace_all=True)
    return True


def replaced_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders that no reader needs since the table was last compacted or rebuilt."""
    past = history(spark, root)
    used = {r.began for r in past.done}
    runs = (n.removeprefix(f"{RUN_COLUMN}=") for n in files.names(spark, root) if n.startswith(f"{RUN_COLUMN}="))
    return [f"{root}/{RUN_COLUMN}={r}" for r in runs if r < past.generation and r not in used]


def changes_since(spark: SparkSession, root: str, position: str) -> list[tuple[Run, list[Run], list[Run]]]:
    """The runs that began after ``position`` and changed rows, with the runs whose rows each replaced and all before it."""
    found: dict[Run, tuple[list[Run], list[Run]]] = {}
    before: list[Run] = []
    for generation in sorted(files.names(spark, f"{root}/_runs")):
        done = _recorded(spark, root, generation, "done")
        for i, run in enumerate(done):
            if run.began > position and run.kind != "mark" and run.name != COMPACTED and run not in found:
                past = before if run.name == REBUILT else done[:i]
                found[run] = live_runs(past) if run.name == REBUILT or run.kind == "again" else [], past
        before = done
    return [(run, *past) for run, past in sorted(found.items())]
