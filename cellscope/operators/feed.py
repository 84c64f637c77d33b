"""What the raw feed really carries, to notice producers that leave the agreed event fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.operators.intake import JSON_OPTIONS, parse_fields
from cellscope.schemas import RAW_FIELDS

_KINDS = ("string", "number", "null", "other")


def profile_feed_fields(raw: DataFrame) -> DataFrame:
    """Each top-level key of the well-formed lines: how many lines have it, with which JSON types, and when.

    Keys count as sent, with escapes resolved. A key given twice in a line counts once, with its
    last value. The agreed fields that never occur have counts of 0 and null times.
    """
    options = {k: v for k, v in JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    lines = parse_fields(raw.select("raw_record", "run_start")).where("not malformed")
    pairs = F.map_entries(F.from_json("raw_record", "map<string, variant>", options))
    # map_from_entries refuses repeated keys, so a pair goes when its key stands behind it again
    keys = F.transform("pairs", lambda p: p["key"])
    last = F.filter("pairs", lambda p, i: ~F.array_contains(F.slice(F.col("keys"), i + 2, F.size("keys")), p["key"]))
    once = F.when(F.size(F.array_distinct("keys")) == F.size("keys"), F.col("pairs")).otherwise(last)
    found = lines.select("run_start", pairs.alias("pairs")).withColumn("keys", keys).select("run_start", F.inline(once).alias("field", "value"))

    kind = F.coalesce(F.schema_of_variant("value"), F.lit("VOID"))
    number = kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
    kind = F.when(kind == "STRING", "string").when(number, "number").when(kind == "VOID", "null").otherwise("other")
    seen = found.select("field", "run_start", kind.alias("kind")).groupBy("field").agg(
        *(F.count_if(F.col("kind") == k).alias(f"{k}_count") for k in _KINDS),
        F.min("run_start").alias("first_run_start"),
        F.max("run_start").alias("last_run_start"),
    )
    agreed = raw.sparkSession.createDataFrame([(f,) for f in RAW_FIELDS], "field string").withColumn("in_contract", F.lit(True))
    counts = [F.coalesce(f"{k}_count", F.lit(0).cast("long")).alias(f"{k}_count") for k in _KINDS]
    whole = seen.join(agreed, "field", "full_outer").select("field", F.coalesce("in_contract", F.lit(False)).alias("in_contract"), *counts, "first_run_start", "last_run_start")
    total = F.col("string_count") + F.col("number_count") + F.col("null_count") + F.col("other_count")
    return whole.select("field", "in_contract", total.alias("line_count"), *(f"{k}_count" for k in _KINDS), "first_run_start", "last_run_start")
