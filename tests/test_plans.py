"""Physical plans: filters reach the scan, unused columns are not read, no Python runs per row."""

import contextlib
import io
from datetime import date

from cellscope.operators import network
from cellscope.operators.selection import Selection
from cellscope.operators.star import Star
from cellscope import entrypoints


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_date_selection_is_pushed_to_the_fact_scan(spark, medium):
    sel = Selection.of(date(2026, 7, 1), date(2026, 7, 3), region=["North"])
    text = plan_text(network.network_kpis(Star.load(spark, medium), sel))
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts" in text
    assert "ReadSchema: struct<subscriber_key:bigint,tower_key:bigint,event_ts:timestamp" in text


def test_fact_scan_reads_only_needed_columns(spark, medium):
    text = plan_text(network.service_mix(Star.load(spark, medium)))
    assert "ReadSchema: struct<subscriber_key:bigint,tower_key:bigint,event_type:string>" in text


def test_no_python_evaluation_in_any_report(spark, small):
    names = [n for n in dir(entrypoints) if not n.startswith("_") and callable(getattr(entrypoints, n))]
    names = [n for n in names if getattr(getattr(entrypoints, n), "__module__", "") == entrypoints.__name__]
    assert len(names) > 50
    for name in names:
        text = plan_text(getattr(entrypoints, name)(spark, small))
        assert "EvalPython" not in text and "PythonUDF" not in text and "FlatMapGroupsInPandas" not in text, name


def test_reports_shuffle_rows_of_their_own_grain(spark, small):
    star = Star.load(spark, small)
    for report in (network.traffic_trend, network.traffic_heatmap, network.approx_network_kpis):
        text = plan_text(report(star))
        grouped = [x for x in text.splitlines() if x.startswith("Keys") and "subscriber_key" in x]
        assert all("event_type" not in x and "tower_key" not in x and "hour" not in x for x in grouped), grouped
