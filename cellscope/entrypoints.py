"""Ready-to-run reports over a folder of tables, with default parameters.

Each function takes a session and the folder holding the Parquet tables and
returns a lazy DataFrame. They are thin: the work is in ``cellscope.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datetime import date

from cellscope.operators import customers as C
from cellscope.operators import explore as X
from cellscope.operators import feed, forecast, history, movement
from cellscope.operators import gate as G
from cellscope.operators import intake as I
from cellscope.operators import quality as Q
from cellscope.operators import network as N
from cellscope.operators import watch as W
from cellscope.operators.selection import ALL, Selection
from cellscope.session import new_work_folder
from cellscope.sources import lake
from cellscope.sources.tables import read_table
from cellscope.operators.star import Star, usage_wide_view as _wide


def _star(spark: SparkSession, folder: str) -> Star:
    return Star.load(spark, folder)


# -- network ---------------------------------------------------------------
def network_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return N.network_kpis(_star(spark, folder))


def approx_network_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return N.approx_network_kpis(_star(spark, folder))


def approx_daily_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return N.approx_daily_subscribers(_star(spark, folder))


def daily_network_report(spark: SparkSession, folder: str) -> DataFrame:
    return N.daily_network_report(_star(spark, folder), read_table(spark, folder, "load_metrics"))


def tower_busy_hours(spark: SparkSession, folder: str) -> DataFrame:
    return N.tower_busy_hours(_star(spark, folder))


def traffic_trend(spark: SparkSession, folder: str) -> DataFrame:
    return N.traffic_trend(_star(spark, folder))


def traffic_trend_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return N.traffic_trend_pivot(_star(spark, folder))


def traffic_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return N.traffic_heatmap(_star(spark, folder))


def heatmap_intensity(spark: SparkSession, folder: str) -> DataFrame:
    return N.heatmap_intensity(_star(spark, folder))


def service_mix(spark: SparkSession, folder: str) -> DataFrame:
    return N.service_mix(_star(spark, folder))


def service_share(spark: SparkSession, folder: str) -> DataFrame:
    return N.service_share(_star(spark, folder))


def regional_performance(spark: SparkSession, folder: str) -> DataFrame:
    return N.regional_performance(_star(spark, folder))


def tower_summary(spark: SparkSession, folder: str) -> DataFrame:
    return N.tower_summary(_star(spark, folder))


def tower_detail(spark: SparkSession, folder: str) -> DataFrame:
    return N.tower_detail(_star(spark, folder))


def tower_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return N.tower_coverage(_star(spark, folder))


def tower_intensity(spark: SparkSession, folder: str) -> DataFrame:
    return N.tower_intensity(_star(spark, folder))


def top_towers(spark: SparkSession, folder: str) -> DataFrame:
    return N.top_towers(_star(spark, folder))


def search_towers(spark: SparkSession, folder: str) -> DataFrame:
    return N.search_towers(_star(spark, folder))


def usage_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    return _wide(_star(spark, folder), ALL)


# -- customers -------------------------------------------------------------
def subscriber_base(spark: SparkSession, folder: str) -> DataFrame:
    return C.subscriber_base(_star(spark, folder))


def avg_usage_per_active_user(spark: SparkSession, folder: str) -> DataFrame:
    return C.avg_usage_per_active_user(_star(spark, folder))


def avg_usage_per_subscriber(spark: SparkSession, folder: str) -> DataFrame:
    return C.avg_usage_per_subscriber(_star(spark, folder))


def plan_usage(spark: SparkSession, folder: str) -> DataFrame:
    return C.plan_usage(_star(spark, folder))


def plan_data_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return C.plan_data_consumption(_star(spark, folder))


def subscribers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return C.subscribers_by_city(_star(spark, folder))


def weekday_vs_weekend(spark: SparkSession, folder: str) -> DataFrame:
    return C.weekday_vs_weekend(_star(spark, folder))


def subscriber_detail(spark: SparkSession, folder: str) -> DataFrame:
    return C.subscriber_detail(_star(spark, folder))


def top_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return C.top_subscribers(_star(spark, folder))


def search_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return C.search_subscribers(_star(spark, folder))


def city_sms_usage(spark: SparkSession, folder: str) -> DataFrame:
    return C.city_sms_usage(_star(spark, folder))


def usage_per_subscriber(spark: SparkSession, folder: str) -> DataFrame:
    return C.usage_per_subscriber(_star(spark, folder))


# -- recorded quality ------------------------------------------------------
def latest_quality(spark: SparkSession, folder: str) -> DataFrame:
    return Q.latest_quality(read_table(spark, folder, "load_metrics"))


def quarantine_trend(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quarantine_trend(read_table(spark, folder, "load_metrics"))


def load_latency(spark: SparkSession, folder: str) -> DataFrame:
    return Q.load_latency(read_table(spark, folder, "usage_facts"))


# -- exploration -----------------------------------------------------------
def cross_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return X.cross_analysis(_star(spark, folder))


def facet_counts(spark: SparkSession, folder: str) -> DataFrame:
    return X.facet_counts(_star(spark, folder))


def value_search(spark: SparkSession, folder: str) -> DataFrame:
    return X.value_search(_star(spark, folder), field="tower")


def smart_search(spark: SparkSession, folder: str) -> DataFrame:
    """Search every selection field for the text ``00`` (tower and subscriber ids)."""
    return X.smart_search(_star(spark, folder), q="00")


def drill_down(spark: SparkSession, folder: str) -> DataFrame:
    """Towers of the North region, busiest first."""
    return X.drill_down(_star(spark, folder), path="geography", chosen=["North"])


#: Example comparison: the first six days of July 2026 against the next six.
WEEK_A = Selection.of(date(2026, 7, 1), date(2026, 7, 6))
WEEK_B = Selection.of(date(2026, 7, 7), date(2026, 7, 12))


def compare_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return X.compare_kpis(_star(spark, folder), read_table(spark, folder, "load_metrics"), WEEK_A, WEEK_B)


def compare_trend(spark: SparkSession, folder: str) -> DataFrame:
    """South's hourly trend beside North's totals."""
    return X.compare_trend(_star(spark, folder), Selection.of(region=["North"]), Selection.of(region=["South"]))


def evaluate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return X.evaluate_alerts(
        _star(spark, folder), read_table(spark, folder, "load_metrics"), read_table(spark, folder, "alert_rules")
    )


def alert_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return X.alert_transitions(
        _star(spark, folder), read_table(spark, folder, "load_metrics"), read_table(spark, folder, "alert_rules")
    )


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    return X.executive_summary(_star(spark, folder), read_table(spark, folder, "load_metrics"))


# -- raw lines and load quality --------------------------------------------
def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "usage_raw")


def validate_usage_records(spark: SparkSession, folder: str) -> DataFrame:
    return I.validate_usage_records(_raw(spark, folder))


def typed_valid_events(spark: SparkSession, folder: str) -> DataFrame:
    return I.typed_valid_events(_raw(spark, folder))


def quarantine_usage_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine under its interval folders in the shared work folder and read it back."""
    rows, root = I.quarantine_usage_records(_raw(spark, folder)), new_work_folder(spark, "quarantine")
    lake.write_quarantine(rows, root)
    return lake.read_quarantine(spark, root).select(*rows.columns)


def assign_usage_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return I.assign_usage_intervals(_raw(spark, folder))


def interval_load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return G.interval_load_metrics(_raw(spark, folder))


def interval_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    t = read_table
    return G.interval_quality_gate(_raw(spark, folder), t(spark, folder, "subscribers"), t(spark, folder, "towers"))


def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return G.quarantine_reason_counts(_raw(spark, folder))


def reconcile_loaded_intervals(spark: SparkSession, folder: str) -> DataFrame:
    t = read_table
    return G.reconcile_loaded_intervals(
        _raw(spark, folder), t(spark, folder, "load_metrics"), t(spark, folder, "subscribers"), t(spark, folder, "towers")
    )


def interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return G.interval_coverage(_raw(spark, folder))


def dimension_misses(spark: SparkSession, folder: str) -> DataFrame:
    t = read_table
    return G.dimension_misses(_raw(spark, folder), t(spark, folder, "subscribers"), t(spark, folder, "towers"))


def resolve_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = read_table
    return G.resolve_fact_keys(_raw(spark, folder), t(spark, folder, "subscribers"), t(spark, folder, "towers"))


def audit_warehouse_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = read_table
    return G.audit_warehouse_keys(t(spark, folder, "usage_facts"), t(spark, folder, "subscribers"), t(spark, folder, "towers"))


# -- watching ----------------------------------------------------------------
def interval_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    return W.interval_arrival_delay(read_table(spark, folder, "usage_raw"), read_table(spark, folder, "usage_landings"))


def subscriber_churn_signals(spark: SparkSession, folder: str) -> DataFrame:
    return W.subscriber_churn_signals(read_table(spark, folder, "usage_facts"), read_table(spark, folder, "subscribers"))


def tower_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return W.tower_anomalies(read_table(spark, folder, "usage_facts"), read_table(spark, folder, "towers"))


def forecast_tower_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_tower_traffic(read_table(spark, folder, "usage_facts"), read_table(spark, folder, "towers"))


def cloned_sim_suspects(spark: SparkSession, folder: str) -> DataFrame:
    return movement.cloned_sim_suspects(*(read_table(spark, folder, t) for t in ("usage_facts", "subscribers", "towers")))


def plan_usage_at_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Write the subscriber history in the shared work folder and report usage by it."""
    versions = history.subscriber_history(read_table(spark, folder, "subscribers"), read_table(spark, folder, "subscriber_updates"))
    path = new_work_folder(spark, "subscriber-history")
    versions.write.parquet(path)
    return history.plan_usage_at_event_time(I.typed_valid_events(_raw(spark, folder)), spark.read.schema(versions.schema).parquet(path))


def profile_feed_fields(spark: SparkSession, folder: str) -> DataFrame:
    return feed.profile_feed_fields(read_table(spark, folder, "usage_raw"))
