"""Archives, typed lines and dated loads on small files that the tests write."""

import datetime
import zipfile

import pytest
from pyspark.sql import functions as F

from tablecraft.plans import deliveries
from tablecraft.sources.compressed import archive_members, zip_lines

GOOD = "1|ABCDEF|2|1996-07-04|1996-08-01||3|32.38|Caf\xe9 \"Nord |1 Street|Reims||51100|France|1996-07-05 10:00:00.000123"


@pytest.fixture
def archive(tmp_path):
    """A made-up archive: good and damaged lines, an empty member, a folder, and separators that end no line."""
    bad = [GOOD.replace("32.38", "n/a"), GOOD.rsplit("|", 1)[0], GOOD.replace("1996-07-04", "1996-02-30"), GOOD.replace("|3|", "|40000|"), "", GOOD + "|x"]
    with zipfile.ZipFile(tmp_path / "orders.zip", "w", zipfile.ZIP_DEFLATED) as out:
        out.writestr("a.txt", "\n".join(["header", GOOD, *bad]).encode("latin-1"))
        out.writestr("none/", "")
        out.writestr("empty.txt", "")
        for i in range(12):
            out.writestr(f"many/{i}.txt", f"header\r\n{GOOD}\x0c\n".encode("latin-1"))
    return str(tmp_path)


def test_members_are_read_by_several_tasks(spark, archive):
    assert archive_members(spark, archive).count() == 14
    lines = zip_lines(spark, archive).withColumn("task", F.spark_partition_id())
    assert lines.count() == 8 + 24
    assert lines.select("task").distinct().count() > 1
    assert {r.line for r in lines.where("line_no = 2 AND member LIKE 'many%'").collect()} == {GOOD + "\x0c"}


def test_typed_orders_and_rejects(spark, archive, tmp_path):
    rows = deliveries.load_archived_orders(spark, archive, f"{tmp_path}/out").where("member = 'a.txt'").collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row.order_id, row.ship_name, row.shipped_date, row.ship_region) == (1, "Caf\xe9 \"Nord ", None, None)
    assert (row.order_date, row.loaded_at) == (datetime.date(1996, 7, 4), datetime.datetime(1996, 7, 5, 10, 0, 0, 123))
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects")
    assert sorted(r.reason for r in rejects.where("member = 'a.txt'").collect()) == sorted([
        "freight is no float", "14 fields instead of 15", "order_date is no date", "ship_via is no smallint", "1 fields instead of 15", "16 fields instead of 15",
    ])
    assert rejects.where("member LIKE 'many%'").select("reason").distinct().collect() == [("loaded_at is no timestamp_ntz",)]


def test_a_date_delivered_again_replaces_only_itself(spark, tmp_path):
    columns = "load_date date, order_id long, delivery int"
    day = [datetime.date(1997, 1, d) for d in (1, 2, 3)]
    first = spark.createDataFrame([(day[0], 1, 1), (day[0], 1, 1), (day[1], 2, 1), (day[1], 3, 1)], columns)
    second = spark.createDataFrame([(day[1], 4, 2), (day[2], 5, 2)], columns)
    for delivery in (first, second, second):
        deliveries.load_delivery(delivery, f"{tmp_path}/table")
    found = spark.read.schema(first.schema).parquet(f"{tmp_path}/table").select(first.columns)
    assert sorted(map(tuple, found.collect())) == [(day[0], 1, 1), (day[0], 1, 1), (day[1], 4, 2), (day[2], 5, 2)]
