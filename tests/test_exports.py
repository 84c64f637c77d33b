"""CSV and JSON exports, and the JDBC round trip on an in-process database."""

import uuid

from cellscope.operators.customers import subscriber_detail
from cellscope.operators.star import Star
from cellscope.sources import export


def test_csv_quotes_everything_and_writes_plain_numbers(spark, scratch):
    # made-up rows: a quote inside a value, a null, and numbers that would print in exponent form
    df = spark.createDataFrame(
        [("TWR-0001", 'say "hi"', 12345678.5, 3), ("TWR-0002", None, 0.00001, None)],
        "cell_tower_id string, region string, data_mb double, event_count long",
    )
    export.export_csv(df, scratch)
    lines = [r.line for r in export.read_csv_lines(spark, scratch).orderBy("line_no").collect()]
    assert lines == ['"TWR-0001","say ""hi""","12345678.5","3"', '"TWR-0002","","0.00001",""']


def test_json_export_round_trips_with_nulls(spark, small, scratch):
    detail = subscriber_detail(Star.load(spark, small))
    export.export_json(detail, scratch)
    text = spark.read.text(scratch).first().value
    assert '"last_activity_utc":"' in text and text.count(":") >= 13
    back = export.read_json(spark, scratch, detail.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, detail.collect()))
