"""Subscriber attributes as they were at a time, and usage reported by them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.operators.gate import TYPED_VALID_EVENTS_SQL


def subscriber_history(subscribers: DataFrame, updates: DataFrame) -> DataFrame:
    """One row for each version of a subscriber's plan and city, with the time in which it applies.

    A version applies from valid_from (null: since ever) up to valid_to (null: until now), without
    the end. The row in ``subscribers`` is the version before the first update. Of
    updates at the same time the greatest plan_type applies, then the greatest city.
    """
    version = F.max(F.struct("plan_type", "city")).alias("v")
    changes = updates.groupBy("subscriber_id", F.col("updated_at").alias("valid_from")).agg(version)
    first = subscribers.select("subscriber_id", F.lit(None).cast("timestamp").alias("valid_from"), F.struct("plan_type", "city").alias("v"))
    order = Window.partitionBy("subscriber_id").orderBy(F.col("valid_from").asc_nulls_first())
    return first.union(changes).select("subscriber_id", "v.*", "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def plan_usage_at_event_time(events: DataFrame, history: DataFrame) -> DataFrame:
    """Daily usage by the plan and city that each subscriber had when the event happened.

    ``events`` are typed usage events, ``history`` is that of :func:`subscriber_history`. Events of
    a subscriber without a version at that time count under null. Usage is summed by
    subscriber first, so subscribers are counted without shuffling events again.
    """
    versions = history.withColumnRenamed("subscriber_id", "id")
    applies = (F.col("valid_from").isNull() | (F.col("event_ts") >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (F.col("event_ts") < F.col("valid_to")))
    dated = events.join(versions, (F.col("subscriber_id") == F.col("id")) & applies, "left")
    sums = {
        "total_bytes": F.coalesce("bytes_up", F.lit(0)) + F.coalesce("bytes_down", F.lit(0)),
        "total_duration_sec": F.coalesce("duration_sec", F.lit(0)),
        "total_sms": F.coalesce("sms_count", F.lit(0)),
    }
    by = [F.to_date("event_ts").alias("day"), "plan_type", "city"]
    each = dated.groupBy(*by, "subscriber_id").agg(F.count("*").alias("event_count"), *(F.sum(c).alias(n) for n, c in sums.items()))
    return each.groupBy("day", "plan_type", "city").agg(
        F.sum("event_count").alias("event_count"), F.count("*").alias("subscriber_count"), *(F.sum(n).alias(n) for n in sums)
    )


PLAN_USAGE_AT_EVENT_TIME_SQL = f"""
WITH u AS (SELECT DISTINCT subscriber_id, plan_type, city, updated_at FROM subscriber_updates),
e AS (SELECT *, row_number() OVER () AS n FROM ({TYPED_VALID_EVENTS_SQL})),
m AS (SELECT e.*, u.subscriber_id AS changed, u.plan_type, u.city,
             row_number() OVER (PARTITION BY n ORDER BY u.updated_at DESC NULLS LAST, u.plan_type DESC, u.city DESC) AS nth
      FROM e LEFT JOIN u ON u.subscriber_id = e.subscriber_id AND timezone('UTC', u.updated_at) <= e.event_ts)
SELECT CAST(m.event_ts AS DATE) AS day, CASE WHEN changed IS NULL THEN s.plan_type ELSE m.plan_type END AS plan_type,
       CASE WHEN changed IS NULL THEN s.city ELSE m.city END AS city, count(*) AS event_count,
       count(DISTINCT m.subscriber_id) AS subscriber_count, CAST(sum(coalesce(bytes_up, 0) + coalesce(bytes_down, 0)) AS BIGINT) AS total_bytes,
       CAST(sum(coalesce(duration_sec, 0)) AS BIGINT) AS total_duration_sec, CAST(sum(coalesce(sms_count, 0)) AS BIGINT) AS total_sms
FROM m LEFT JOIN subscribers s ON s.subscriber_id = m.subscriber_id WHERE nth = 1 GROUP BY 1, 2, 3
"""
