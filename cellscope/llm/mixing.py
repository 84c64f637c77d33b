"""Mix sources to target weights along a curriculum that changes with time.

Each source has a weight at the start and at the end of training and a straight
line between. The integral of that line is the source's share of all words; the
share of time t that lies before it tells how many of the source's words training has
used by then. Inverting this cumulative demand gives each document its position
in training, and documents are range-sorted by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .words import WORD

#: Hash ranges that a source is divided into for running totals.
_RANGES = 4096
#: What a plan tells about each document.
_ADDED = ("size", "source_size", "target", "taken", "takes")


def ranked_schedule(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), tilt: float = 0.5) -> DataFrame:
    """Give the sources of ``docs``, by code point and null last, the given weights in turn.

    Odd ranks fade from (1 + tilt) times their weight to (1 - tilt), even ones
    grow the other way, so that the mean stays the weight. Returns source, first
    and last (weights at the start and end of training).
    """
    ranked = docs.select("source").distinct().withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    turn = F.when(F.col("rank") % 2 == 0, tilt).otherwise(-tilt)
    return ranked.select("source", (weight * (1 + turn)).alias("first"), (weight * (1 - turn)).alias("last"))


def _key(source: str = "source") -> Column:
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _targets(sizes: DataFrame, schedule: DataFrame, most: int) -> DataFrame:
    """Share all words by weight; no source exceeds ``most`` times its size.

    Sources reach their limit in the order of limit by weight. Going through them in
    this order, the level (words for each unit of weight) is what the sources
    before leave to the rest; a source whose limit is below it takes its limit.
    """
    weight = (F.col("first") + F.col("last")) / 2
    plan = schedule.select(_key().alias("key"), "first", "last", weight.alias("weight"))
    plan = sizes.join(plan, "key").withColumn("limit", F.col("source_size") * most)
    every = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    plan = plan.withColumn("level", level).withColumn("capped", F.col("limit") <= F.col("level") * F.col("weight"))
    common = F.coalesce(F.max(F.when(~F.col("capped"), F.col("level"))).over(every), F.lit(0.0))
    target = F.when(F.col("capped"), F.col("limit")).otherwise(common * F.col("weight"))
    return plan.select("key", "source_size", "first", "last", target.cast("double").alias("target"))


def plan_mix(docs: DataFrame, schedule: DataFrame, most: int = 3) -> DataFrame:
    """Decide for each row of ``docs`` (doc_id, text, source) what the mix takes of it.

    ``schedule`` has source, first and last: weights above 0 at the start and end of
    training (see :func:`ranked_schedule`). Adds size (words in the text, 0 for null),
    source_size, target (the source's words in the mix), taken (words of this row,
    repeats counted) and takes: the position in training, from 0 to 1, of each time it is
    used. Columns of these names are replaced, all others kept. Sources are used in the order
    of a hash, over and over until their target is met. Documents are used whole: the last
    one counts if the source's words then come nearer to the target.
    Rows without words take nothing. A repeated row is a document of its own.

    Running totals are taken in hash ranges first, so a source with most of
    the rows is spread over as many tasks as there are ranges.
    """
    order = F.xxhash64("_doc_id")
    kept = [c for c in docs.columns if c not in _ADDED]
    sized = docs.select(*(F.col(c).alias(f"_{c}") for c in kept)).withColumns(
        {
            "size": F.coalesce(F.regexp_count("_text", F.lit(WORD)), F.lit(0)).cast("long"),
            "key": _key("_source"),
            "place": order,
            "range": F.pmod(F.shiftrightunsigned(order, 20), F.lit(_RANGES)),
        }
    )
    ranges = sized.groupBy("key", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    sizes = ranges.groupBy("key").agg(F.sum("words").alias("source_size"))
    parts = starts.join(_targets(sizes, schedule, most), "key").drop("words")

    within = Window.partitionBy("key", "range").orderBy("place", "_doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.join(parts, ["key", "range"]).withColumn("start", F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0)))

    def take(i: Column) -> Column:
        start = F.col("start") + i * F.col("source_size")
        both, done = F.col("first") + F.col("last"), start / F.col("target")
        at = done * both / (F.col("first") + F.sqrt(F.col("first") ** 2 + (F.col("last") - F.col("first")) * both * done))
        return F.when(start + F.col("size") / 2 <= F.col("target"), at)

    takes = F.array_compact(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), take))
    placed = placed.withColumn("takes", F.when((F.col("size") > 0) & (F.col("target") > 0), takes).otherwise(F.array().cast("array<double>")))
    placed = placed.withColumn("taken", F.col("size") * F.size("takes"))
    return placed.select(*(F.col(f"_{c}").alias(c) for c in kept), *_ADDED)


def training_order(plan: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: ``columns`` of each use of a document, range-sorted by training position."""
    return plan.select(*columns, F.explode("takes").alias("takes")).orderBy("takes", "doc_id").select(*columns)
