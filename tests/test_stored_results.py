"""Jobs whose results must keep rows, lines and page ids apart."""

import io
import zipfile

from pyspark.sql import Row

from tablecraft.plans import sales, transactions
from tablecraft.sources.compressed import zip_lines
from tablecraft.streaming.links import store_new_links, stored_links
from tests.oracle import assert_matches


def test_zip_lines_end_only_at_line_ends(spark, tmp_path):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.writestr("a.txt", b"one\x0ctwo\x85three\r\nfour\n")
    (tmp_path / "a.zip").write_bytes(content.getvalue())
    assert [r.line for r in zip_lines(spark, str(tmp_path)).orderBy("line_no").collect()] == ["one\x0ctwo\x85three", "four"]


def test_link_store_lowers_page_ids(spark, tmp_path):
    # Made-up pages, the later ones arriving first.
    page = lambda i, name: Row(page_id=i, url="http://h.example/", html=f'<a href="{name}">x</a>')
    store = store_new_links(str(tmp_path / "links"))
    store(spark.createDataFrame([page(7, "a"), page(8, "b")]), 0)
    store(spark.createDataFrame([page(3, "a"), page(9, "b")]), 1)
    got = {r.link: r.first_page_id for r in stored_links(spark, str(tmp_path / "links")).collect()}
    assert got == {"http://h.example/a": 3, "http://h.example/b": 8}


def test_valid_and_rejected_transactions_lie_apart(spark, odd_dir):
    result = transactions.validate_transactions(spark, odd_dir)
    places = {(r.valid, r.part) for r in result.selectExpr("valid", "regexp_extract(input_file_name(), 'valid=(true|false)', 1) AS part").distinct().collect()}
    assert places == {(True, "true"), (False, "false")}


def test_category_stock_list(spark, odd_dir, mid_dir):
    for folder in (odd_dir, mid_dir):
        assert_matches(sales.category_stock_list(spark, folder), folder, sales.CATEGORY_STOCK_LIST_SQL)
