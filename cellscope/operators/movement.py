"""Subscribers who seem to move faster than anyone can."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def cloned_sim_suspects(facts: DataFrame, subscribers: DataFrame, towers: DataFrame, top_speed: float = 900.0, least_km: float = 50.0) -> DataFrame:
    """Pairs of successive sightings at towers too far apart for the time between.

    A sighting is a subscriber at a tower at a time, however many events tell of it. Towers
    without a possible position are left out. Sightings follow each other by time, then
    tower_key. They are paired within each hour of a subscriber; then the last of an hour meets the
    first of the subscriber's next hour with any. So the busiest subscriber is spread over
    as many tasks as there are hours.
    """
    possible = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    places = towers.where(possible).select("tower_key", "cell_tower_id", "latitude", "longitude")
    hour = F.date_trunc("hour", "event_ts").alias("hour")
    seen = facts.select("subscriber_key", hour, "event_ts", "tower_key").distinct().join(places, "tower_key")
    at = F.struct("event_ts", "tower_key", "cell_tower_id", "latitude", "longitude").alias("at")
    seen = seen.select("subscriber_key", "hour", at)

    within = Window.partitionBy("subscriber_key", "hour").orderBy("at.event_ts", "at.tower_key")
    near = seen.select("subscriber_key", F.col("at").alias("a"), F.lead("at").over(within).alias("b"))
    ends = seen.groupBy("subscriber_key", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    hours = Window.partitionBy("subscriber_key").orderBy("hour")
    across = ends.select("subscriber_key", F.col("last").alias("a"), F.lead("first").over(hours).alias("b"))

    km = distance_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    between = (F.unix_micros("b.event_ts") - F.unix_micros("a.event_ts")) / 3.6e9
    pairs = near.union(across).where("b is not null").withColumns({"distance_km": km, "hours": between})
    odd = pairs.where((F.col("distance_km") >= least_km) & (F.col("distance_km") > top_speed * F.col("hours")))
    return odd.join(subscribers.select("subscriber_key", "subscriber_id"), "subscriber_key").select(
        "subscriber_id",
        F.col("a.event_ts").alias("from_ts"),
        F.col("a.cell_tower_id").alias("from_tower_id"),
        F.col("b.event_ts").alias("to_ts"),
        F.col("b.cell_tower_id").alias("to_tower_id"),
        "distance_km",
    )


CLONED_SIM_SUSPECTS_SQL = """
WITH s AS (
  SELECT DISTINCT f.subscriber_key, f.event_ts, f.tower_key, t.cell_tower_id, radians(t.latitude) AS lat, radians(t.longitude) AS lon
  FROM usage_facts f JOIN towers t USING (tower_key)
  WHERE t.latitude BETWEEN -90 AND 90 AND t.longitude BETWEEN -180 AND 180),
p AS (
  SELECT *, lead(event_ts) OVER w AS to_ts, lead(cell_tower_id) OVER w AS to_tower_id, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2
  FROM s WINDOW w AS (PARTITION BY subscriber_key ORDER BY event_ts, tower_key)),
d AS (
  SELECT *, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((lat2 - lat) / 2), 2) + cos(lat) * cos(lat2) * pow(sin((lon2 - lon) / 2), 2)))) AS distance_km
  FROM p WHERE to_ts IS NOT NULL)
SELECT u.subscriber_id, timezone('UTC', event_ts) AS from_ts, cell_tower_id AS from_tower_id, timezone('UTC', to_ts) AS to_ts, to_tower_id, distance_km
FROM d JOIN subscribers u USING (subscriber_key)
WHERE distance_km >= 50 AND distance_km > 900 * (epoch_us(to_ts) - epoch_us(event_ts)) / 3.6e9
"""
