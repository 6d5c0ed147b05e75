"""Document fingerprints that show how much two versions differ.

A text is taken as the set of its sentences, long ones cut into runs of words,
each by its 64-bit digest. The text itself says where to cut, so an edit changes
only the few pieces around it, also in a text of one paragraph. The fingerprint is
an invertible Bloom lookup table: each digest is added to three cells, which hold a
count, the digests and their checksums, both combined by exclusive or. Subtracting
the cells of two versions leaves only the digests that differ. Cells that hold a
single one reveal it; taking it out of its other cells reveals more, until none is
left. If the rest cannot be taken apart, larger tables are tried, and after the
largest the digests themselves are compared.

Large sets are split by digest into segments of about ``PER_SEGMENT`` each, so
the work grows with the text and not with its square. The tables of a fingerprint serve
its comparisons too; only beside a text of more segments are they made anew. An
absent text counts as empty; two texts without pieces are alike.

Everything runs as built-in expressions inside Spark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENDS = ".!?"  # of sentences; a class with several marks beyond Latin makes the search ten times slower
# Beyond 48 characters a piece ends with the word. Where no word ends in 48 more, common characters of
# scripts without blanks, and of codes, end it.
PIECE = rf"[^\n{ENDS}]{{1,48}}+[^\s{ENDS}]{{0,48}}+[^\s{ENDS}aA0一-俿のกา]{{0,416}}+[^\n{ENDS}]?[{ENDS}]*+|[{ENDS}]++"
PER_SEGMENT = 4
SIZES = (4, 8, 16, 32, 64, 128, 256, 512)  # cells in each of the three parts of a table
CELLS = "array<struct<n: int, keys: bigint, checks: int>>"
ROUNDS = 12
BUCKET, RANGES = 200, 1_024  # documents that are put in order together, and ranges of ids with as many documents each


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once."""
    return F.transform(F.array(value), use)[0]


def digests(text: Column) -> Column:
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(p)))


def segments(count: Column) -> Column:
    """Into how many segments a set of so many digests is split: a power of two."""
    return F.pow(F.lit(2), F.ceil(F.log2(F.greatest(count / PER_SEGMENT, F.lit(1.0))))).cast("long")


def within(keys: Column, number: Column, segment: Column) -> Column:
    return F.filter(keys, lambda k: k.bitwiseAND(number - 1) == segment)


def split(keys: Column, number: Column) -> Column:
    """The keys of every segment. They are split in two steps, so that few segments look through all of them."""

    def parts(n: Column) -> Column:
        first = F.pow(F.lit(2), F.floor(F.log2(n) / 2)).cast("long")
        fine = lambda own, f, s: F.transform(F.sequence(s, n - 1, f), lambda i: within(own, n, i))
        coarse = lambda f: F.transform(F.sequence(F.lit(0).cast("long"), f - 1), lambda s: let(within(keys, f, s), lambda own: fine(own, f, s)))
        return F.flatten(let(first, coarse))

    return let(number, parts)


def cell(n: Column, keys: Column, checks: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), keys.alias("keys"), checks.alias("checks"))


def entry(key: Column) -> Column:
    return cell(F.lit(1), key, F.hash(key))


def less(a: Column, b: Column) -> Column:
    return cell(a["n"] - b["n"], a["keys"].bitwiseXOR(b["keys"]), a["checks"].bitwiseXOR(b["checks"]))


def spread(items: Column, key: Callable[[Column], Column], size: int) -> Column:
    """Each item with its three cells, one in each part of the table."""
    place = lambda x, part: F.shiftrightunsigned(key(x), 20 + 14 * part).bitwiseAND(F.lit(size - 1)).cast("int") + part * size
    return F.transform(items, lambda x: F.struct(x.alias("item"), *[place(x, part).alias(f"at{part}") for part in range(3)]))


def fold(found: Column, start: Column, i: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``start`` after ``use`` of every item that has the cell ``i``."""
    has = lambda x: (x["at0"] == i) | (x["at1"] == i) | (x["at2"] == i)
    return F.aggregate(found, start, lambda c, x: F.when(has(x), use(c, x["item"])).otherwise(c))


def table(keys: Column, size: int) -> Column:
    empty = cell(F.lit(0), F.lit(0).cast("long"), F.lit(0))
    more = lambda a, b: cell(a["n"] + b["n"], a["keys"].bitwiseXOR(b["keys"]), a["checks"].bitwiseXOR(b["checks"]))
    cells = lambda found: F.transform(F.sequence(F.lit(0), F.lit(3 * size - 1)), lambda i: fold(found, empty, i, more))
    return let(spread(F.transform(keys, entry), lambda x: x["keys"], size), cells)


def peeled(cells: Column, size: int) -> Column:
    """Number of digests in a table that is the difference of two, or null if it can't be taken apart."""

    def state(cells: Column, n: Column, over: bool) -> Column:
        return F.struct(cells.alias("cells"), n.alias("n"), F.lit(over).alias("over"))

    def step(s: Column, _: Column) -> Column:
        alone = F.array_distinct(F.filter(s["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["checks"] == F.hash(c["keys"]))))
        take = lambda found: let(spread(found, lambda x: x["keys"], size), lambda at: F.transform(s["cells"], lambda c, i: fold(at, c, i, less)))
        further = lambda found: F.when(F.size(found) == 0, state(s["cells"], s["n"], True)).otherwise(state(take(found), s["n"] + F.size(found), False))
        return F.when(s["over"], s).otherwise(let(alone, further))

    left = lambda s: F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["keys"] != 0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state(cells, F.lit(0), False), step, lambda s: F.when(~left(s), s["n"]))


def differing(a: Column, b: Column) -> Column:
    """How many digests are in one of two segments only: found from their tables, or else from larger ones."""
    cells = lambda own: F.coalesce(own["cells"], table(own["keys"], SIZES[0]))
    attempts = [peeled(F.zip_with(table(a["keys"], size), table(b["keys"], size), less), size) for size in SIZES[1:]]
    exactly = F.size(F.array_except(a["keys"], b["keys"])) + F.size(F.array_except(b["keys"], a["keys"]))
    found = F.coalesce(peeled(F.zip_with(cells(a), cells(b), less), SIZES[0]), *attempts, exactly)
    one_empty = (F.size(a["keys"]) == 0) | (F.size(b["keys"]) == 0)
    return F.when(one_empty, F.size(a["keys"]) + F.size(b["keys"])).otherwise(found)


def without_tables(keys: Column, number: Column | None = None) -> Column:
    """A sketch of the digests of each segment alone. Comparisons make the tables that they need."""
    parts = lambda all_keys: split(all_keys, segments(F.size(all_keys)) if number is None else number)
    return F.transform(let(keys, parts), lambda own: F.struct(own.alias("keys"), F.lit(None).cast(CELLS).alias("cells")))


def sketch(keys: Column) -> Column:
    """The digests and the smallest table of each segment."""
    return F.transform(without_tables(keys), lambda own: F.struct(own["keys"].alias("keys"), table(own["keys"], SIZES[0]).alias("cells")))


def likeness(a: Column, b: Column) -> Column:
    """Share of all digests of two texts that both have, found from their sketches."""
    number = F.greatest(F.size(a), F.size(b))
    fine = lambda own: F.when(F.size(own) == number, own).otherwise(without_tables(F.flatten(own["keys"]), number.cast("long")))
    total = lambda own: F.aggregate(own["keys"], F.lit(0), lambda n, keys: n + F.size(keys))
    different = F.aggregate(F.zip_with(fine(a), fine(b), differing), F.lit(0), lambda n, d: n + d)
    share = lambda x: F.when(x["both"] == 0, 1.0).otherwise((x["both"] - x["d"]) / (x["both"] + x["d"]))
    return let(F.struct((total(a) + total(b)).alias("both"), different.alias("d")), share)


def fingerprint(sketch: Column) -> Column:
    """The tables of a sketch as text: count, digests and checksums of every cell."""
    return F.transform(sketch, lambda part: part["cells"]).cast("string")


def range_of(ids: Column, bounds: list[float]) -> Column:
    """How many of the ``bounds`` are not above an id, by binary search."""
    steps = F.lit([2**i for i in reversed(range(len(bounds).bit_length()))])
    inside = lambda at, s: F.coalesce(F.get(F.lit(bounds), at + s - 1) <= ids, F.lit(False))
    return F.aggregate(steps, F.lit(0), lambda at, s: F.when(inside(at, s), at + s).otherwise(at))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next``, the text of the next larger ``doc_id``; the first follows the last.

    Ids are cut into ``RANGES`` with about as many documents each, and these into
    buckets. Documents are ordered in their bucket, the first ones of the buckets
    in their range, and the first ones of the ranges among all. A null ``doc_id``
    comes first; equal ones follow by text.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = docs.count()
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / RANGES for i in range(RANGES + 1)], 0.25 / RANGES))) if n else []
    bounds = bounds or [0.0]
    place = F.coalesce(range_of(F.col("doc_id"), bounds), F.lit(-1))
    low, high = (F.get(F.lit(bounds), F.greatest(F.col("range") + i, F.lit(0))) for i in (-1, 0))
    buckets = n // (len(bounds) * BUCKET) + 1
    inner = F.coalesce(F.floor((F.col("doc_id") - low) / (high - low) * buckets), F.lit(0))
    docs = docs.withColumn("range", place).withColumn("bucket", F.when(F.col("range") > 0, inner).otherwise(0))
    order = [F.col("doc_id").asc_nulls_first(), F.col("text")]
    following = docs.withColumn("next", F.lead("text").over(Window.partitionBy("range", "bucket").orderBy(*order)))

    first = lambda rows, *by: rows.groupBy(*by).agg(F.min(F.struct(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "text")).alias("first")).select(*by, "first.*")
    heads = first(docs, "range", "bucket")
    ranges = first(heads, "range")  # RANGES rows and two more at most
    all_ranges = Window.partitionBy(F.lit(0)).orderBy("range")
    start = F.first("text").over(all_ranges)
    ranges = ranges.select("range", F.coalesce(F.lead("text").over(all_ranges), start).alias("after"))
    heads = heads.withColumn("next_head", F.lead("text").over(Window.partitionBy("range").orderBy("bucket"))).join(F.broadcast(ranges), "range")
    heads = heads.select("range", "bucket", F.coalesce("next_head", "after").alias("head"))
    return following.join(heads, ["range", "bucket"]).select("doc_id", "text", F.coalesce("next", "head").alias("next"))
