"""Jobs that link rows over time, orders, files and graphs, against SQL over the same tables."""

import pytest

from tablecraft.plans import  survey
from tablecraft.streaming import orders as order_stream


def test_monthly_totals_survive_restarts_and_late_copies(spark, tmp_path):
    # Made-up exports: the second repeats an order of the first and brings one for an old month.
    exports = [
        [(1, "1997-01-03", 1.25), (2, "1997-02-01", 2.0), (1, "1997-01-03", 1.25)],
        [(1, "1997-01-03", 1.25), (3, "1900-05-09", 4.5), (4, "1997-02-28", 0.25)],
    ]
    for export in exports:
        rows = spark.createDataFrame(export, "order_id long, order_date string, freight float")
        rows.selectExpr("order_id", "cast(order_date as date) order_date", "freight").write.mode("append").parquet(f"{tmp_path}/order_headers.parquet")
        totals = order_stream.monthly_orders_stream(spark, str(tmp_path))
    assert sorted((str(r.month), r.orders, r.freight) for r in totals.collect()) == [
        ("1900-05-01", 1, 4.5), ("1997-01-01", 1, 1.25), ("1997-02-01", 2, 2.25),
    ]


def test_survey_layout_report(spark, tmp_path):
    # Made-up records: a number, an amount in tenths and a letter; the third one does not decode.
    layout = [(1, 1, "N", 2, "count", "Yes", "integer", 0), (2, 3, "A", 2, "amount", "Yes", "decimal", 1), (3, 5, "T", 1, "letter", "Yes", "text", 0), (4, 5, "S", 1, "letter", "No", "text", 0)]
    spark.createDataFrame(layout, "question int, start_column int, variable_name string, field_length int, description string, keep string, value_type string, implied_decimals int").write.parquet(f"{tmp_path}/survey_layout.parquet")
    lines = [(1, "f", "0710a"), (2, "f", "7   b"), (3, "f", "x110a"), (4, "f", "0811")]
    spark.createDataFrame(lines, "line_id long, source_file string, record string").write.parquet(f"{tmp_path}/survey_lines.parquet")
    report = sorted(map(tuple, survey.survey_layout_report(spark, str(tmp_path)).collect()))
    assert report == [(1, "N", "int", 3, 0.0, 2), (2, "A", "double", 3, 1 / 3, 2), (3, "T", "string", 3, 1 / 3, 2)]
