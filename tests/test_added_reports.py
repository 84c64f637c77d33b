"""Load latency checked against a brute-force computation in plain Python."""

import bisect
import math
from collections import defaultdict

from cellscope.operators.quality import load_latency
from cellscope.sources.tables import read_table


def test_load_latency_matches_brute_force(spark, medium):
    facts = read_table(spark, medium, "usage_facts")
    by_day = defaultdict(list)
    for r in facts.select("event_ts", "load_ts").collect():
        by_day[r.event_ts.date()].append(int((r.load_ts - r.event_ts).total_seconds()))
    got = {r.day: r for r in load_latency(facts).collect()}
    assert set(got) == set(by_day)
    for day, delays in by_day.items():
        delays.sort()
        row = got[day]
        assert row.fact_rows == len(delays)
        assert row.max_delay_sec == delays[-1]
        assert row.late_rows == sum(d >= 86400 for d in delays)
        for q, value in ((0.5, row.p50_delay_sec), (0.95, row.p95_delay_sec)):
            lo, hi = bisect.bisect_left(delays, value), bisect.bisect_right(delays, value)
            target = math.ceil(q * len(delays))
            assert hi > lo, "the quantile is one of the delays"
            assert lo - 1 <= target <= hi + 1, (day, q)


def test_pivot_series_fills_missing_cells_with_zero(spark, medium):
    from cellscope.operators import explore, network
    from cellscope.operators.star import Star

    star = Star.load(spark, medium)
    long = network.traffic_trend(star, grain="day")
    wide = explore.pivot_series(long, "hour_utc", "event_type", "event_count", ["data", "sms", "voice"])
    want = network.traffic_trend_pivot(star, grain="day").drop("total")
    assert sorted(map(repr, wide.collect())) == sorted(map(repr, want.collect()))
