from datetime import date, datetime, timezone

import pytest

from cellscope.functions.intervals import leaf_path, parse_start
from cellscope.operators.selection import Selection


def test_accepts_a_full_selection():
    sel = Selection.of("2026-06-20", "2026-06-29", event_type="sms", region="West", plan="business", city="Lorvik")
    assert sel.date_from == date(2026, 6, 20) and sel.event_type == ("sms",) and sel.city == ("Lorvik",)


@pytest.mark.parametrize(
    "kwargs",
    [{"region": ["Atlantis"]}, {"event_type": ["fax"]}, {"plan": ["gold"]}, {"date_from": "14/07/2026"}, {"tower": ["TWR-42"]}],
)
def test_rejects_unknown_values(kwargs):
    with pytest.raises(ValueError):
        Selection.of(**kwargs)


def test_values_are_trimmed_and_deduplicated():
    sel = Selection.of(tower=" TWR-0816,TWR-0093, TWR-0816 ")
    assert sel.tower == ("TWR-0816", "TWR-0093")


def test_at_most_fifty_ids():
    with pytest.raises(ValueError):
        Selection.of(subscriber=[f"SUB-{i:06d}" for i in range(51)])


def test_without_and_with_only():
    sel = Selection.of(region=["North", "South"], plan=["prepaid"])
    assert sel.without("region").region == () and sel.without("region").plan == ("prepaid",)
    assert sel.with_only("region", "East").region == ("East",)
    assert Selection().describe() == "All live data"


def test_interval_start_must_be_aligned_utc():
    assert parse_start("2026-07-14T09:20:00Z") == datetime(2026, 7, 14, 9, 20, tzinfo=timezone.utc)
    assert leaf_path("s3a://lake/raw", parse_start("2026-07-14T09:20:00Z")).endswith("date=2026-07-14/hour=09/minute=20")
    for bad in ("2026-07-14T09:15:00Z", "2026-07-14T09:20:00+02:00", "2026-07-14T09:20:00", "yesterday"):
        with pytest.raises(ValueError):
            parse_start(bad)


def test_unknown_cities_are_rejected_against_the_dimension(spark, small):
    from cellscope.operators.star import Star

    star = Star.load(spark, small)
    known = star.subscribers.select("city").first().city
    assert star.check(Selection.of(city=[known])).city == (known,)
    with pytest.raises(ValueError):
        star.check(Selection.of(city=["Atlantis"]))


def test_from_request_parameters():
    sel = Selection.from_params({"from": "2026-07-12", "to": "2026-07-14", "region": "North, South", "plan": ""})
    assert sel.region == ("North", "South") and sel.plan == () and sel.date_to == date(2026, 7, 14)
    with pytest.raises(ValueError):
        Selection.from_params({"regions": "North"})


def test_dates_are_inclusive_utc_days(spark):
    # made-up event times around the edges of a two-day selection
    times = ["2026-07-11 23:59:59", "2026-07-12 00:00:00", "2026-07-13 23:59:59", "2026-07-14 00:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").selectExpr("CAST(t AS timestamp) AS event_ts")
    sel = Selection.of("2026-07-12", "2026-07-13")
    kept = [str(r.event_ts) for r in df.where(sel.date_predicate("event_ts")).orderBy("event_ts").collect()]
    assert kept == ["2026-07-12 00:00:00", "2026-07-13 23:59:59"]
