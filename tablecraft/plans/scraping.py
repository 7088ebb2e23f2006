"""From stored web pages to reports: fighters' bout tables, and a register of persons with their cases.

Pages are parsed once, where they lie, into one row per table row with its
cells by name. Everything after that is joins and grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.html_tables import named_rows
from tablecraft.session import fresh_folder
from tablecraft.sources.delimited import write_delimited
from tablecraft.sources.tables import spread, stored, table

CELLS = pa.map_(pa.string(), pa.string())
CELL_ROWS = "page_id long, url string, row_no int, table_class string, row_group string, classes array<string>, link string, cells map<string, string>"


def _absolute(url: str | None, link: str | None) -> str | None:
    try:
        return None if link is None else urljoin(url or "", link.strip())
    except ValueError:  # a malformed address leads nowhere
        return None


def _cell_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.int32(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string(), CELLS]
    names = ["page_id", "url", "row_no", "table_class", "row_group", "classes", "link", "cells"]
    for batch in batches:
        for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rows = [
                (page_id, url, i, r.table_class, r.group, r.classes.split(), _absolute(url, r.link), list(r.cells.items()))
                for i, r in enumerate(named_rows(html), start=1)
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def cell_rows(pages: DataFrame) -> DataFrame:
    """Every table row of the pages, with its absolute first link and its named cells."""
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(_cell_rows, CELL_ROWS)


# ---------------------------------------------------------------- bouts

BOUT_CELLS = ["date", "opponent", "record", "location", "decision", "result"]
TOP_PARTICIPANTS, TOP_LOCATIONS = 5, 10


def bouts_of_pages(pages: DataFrame) -> DataFrame:
    """One row per bout. A bout may stand in several table rows, and in several copies of its page: the latest copy counts."""
    rows = cell_rows(pages).where((F.col("table_class") == "dataTable") & F.col("row_group").isNotNull())
    rows = rows.where(F.exists("classes", lambda c: F.startswith(c, F.lit("drawRow"))))

    def first_filled(name: str) -> Column:
        value = F.col("cells")[name]
        return F.min_by(value, F.when(value.isNotNull(), F.col("row_no"))).alias(name)

    bouts = rows.groupBy("page_id", "url", "row_group").agg(F.min("link").alias("opponent_url"), *map(first_filled, BOUT_CELLS))
    latest = F.max_by(F.struct("page_id", "opponent_url", *BOUT_CELLS), "page_id").alias("bout")
    return bouts.groupBy(F.col("url").alias("participant"), F.col("row_group").alias("bout_id")).agg(latest).select("participant", "bout_id", "bout.*")


def scraped_bout_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the bouts of all fighters' pages and reports who fights most, and where most bouts take place.

    Returns report, place (1 first), name (a participant's page or a location), bouts and participants.
    """
    bouts = stored(bouts_of_pages(spread(table(spark, folder, "bout_pages"))), "bouts")
    reports = []
    for report, column, most in (("participants", "participant", TOP_PARTICIPANTS), ("locations", "location", TOP_LOCATIONS)):
        counts = bouts.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("name")).agg(
            F.count(F.lit(1)).alias("bouts"), F.count_distinct("participant").alias("participants")
        )
        top = counts.orderBy(F.desc("bouts"), "name").limit(most)
        # The window runs over the report's few rows.
        reports.append(top.select(F.lit(report).alias("report"), F.row_number().over(Window.orderBy(F.desc("bouts"), "name")).alias("place"), "name", "bouts", "participants"))
    return reports[0].unionByName(reports[1])


# ---------------------------------------------------------------- register of persons

NO_CASE, NO_CHARGE = "No Case Number Available", "No Description Available"


def case_register(pages: DataFrame) -> DataFrame:
    """Persons listed on register pages, with the first case of the page that each one links to, and cleaned values."""
    rows = stored(cell_rows(spread(pages)), "register-rows")
    cell = F.col("cells")
    in_page = Window.partitionBy("page_id").orderBy("row_no")
    persons = rows.where(F.map_contains_key("cells", F.lit("Last"))).select(
        "page_id", F.row_number().over(in_page).alias("row_number"), F.col("link"), *[cell[c].alias(c.lower()) for c in ("Last", "First", "Middle", "Gender", "Age", "City", "State")]
    )
    cases = rows.where(F.array_contains("classes", "detailBackground")).groupBy("page_id").agg(
        F.min_by(F.struct(cell["CASE #"].alias("case_number"), cell["CHARGE DESCRIPTION"].alias("charge")), "row_no").alias("first")
    )
    # Of several pages with one address the first counts, whether it lists cases or not.
    details = pages.groupBy(F.col("url").alias("link")).agg(F.min("page_id").alias("page_id")).join(cases, "page_id").select("link", "first.*")
    gender = F.when(F.contains("gender", F.lit("M")), "Male").when(F.contains("gender", F.lit("F")), "Female").otherwise(F.col("gender"))
    return persons.join(details, "link", "left").select(
        "page_id", "row_number", "last", "first", "middle", gender.alias("gender"), F.when(F.col("age").rlike(r"\A[0-9]+\z"), F.col("age").try_cast("int")).alias("age"),
        "city", "state", F.coalesce("case_number", F.lit(NO_CASE)).alias("case_number"), F.upper(F.coalesce("charge", F.lit(NO_CHARGE))).alias("charge_description"),
    )


def clean_case_register(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned register, also written as delimited text with a header."""
    register = stored(case_register(table(spark, folder, "register_pages")), "case-register")
    write_delimited(register, f"{fresh_folder(spark, 'case-register-export')}/rows")
    return register
