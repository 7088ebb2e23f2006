"""Scraped tables on small made-up pages."""

from tablecraft.plans import scraping

PAGES = "page_id long, url string, html string"


def test_case_register(spark):
    listed = """<table><tr><th>Last</th></tr>
      <tr><td data-th="Last"> Oak&nbsp;</td><td data-th="Gender">m/M</td><td data-th="Age">41</td><td><a href="/d?1">x</a><a href="/d?2">y</a></td></tr>
      <tr><td data-th="Last">Elm<td data-th="Gender">FEM<td data-th="Age">4x<td><a href="/gone">x</a></tr>
      <tr><td data-th="Last"></td><td data-th="Gender">f</td></tr></table>"""
    case = '<tr class="head"><td data-th="CASE #">no</td></tr><tr class="odd detailBackground"><td data-th="CASE #">C{}</td><td data-th="CHARGE DESCRIPTION">a &amp; <b>b</b></td></tr>'
    rows = [(5, "http://r.example/list", listed), (9, "http://r.example/d?1", case.format(9)), (7, "http://r.example/d?1", case.format(7) + case.format(8)), (8, "http://r.example/d?2", None)]
    found = scraping.case_register(spark.createDataFrame(rows, PAGES)).orderBy("row_number").collect()
    # "FEM" holds an M, so it reads as male: the first letter found decides.
    assert [(r.row_number, r.last, r.gender, r.age, r.case_number, r.charge_description) for r in found] == [
        (1, "Oak", "Male", 41, "C7", "A & B"),
        (2, "Elm", "Male", None, scraping.NO_CASE, scraping.NO_CHARGE.upper()),
        (3, None, "f", None, scraping.NO_CASE, scraping.NO_CHARGE.upper()),
    ]


def test_bouts_merge_rows_and_page_copies(spark):
    bout = '<tbody id="{}"><tr class="drawRow0"><td data-th="location">{}</td><td data-th="result"></td></tr><tr class="drawRow0 more"><td data-th="result">win</td></tr><tr class="adRow"><td data-th="location">Ad</td></tr></tbody>'
    page = '<table class="profile"><tbody id="c"><tr class="drawRow0"><td data-th="location">Home</td></tr></tbody></table><table class="dataTable">{}</table>'
    rows = [(1, "u/1", page.format(bout.format("a", "Hall"))), (2, "u/1", page.format(bout.format("a", "Hall") + bout.format("b", " "))), (3, "u/2", None)]
    found = scraping.bouts_of_pages(spark.createDataFrame(rows, PAGES)).collect()
    assert sorted((r.participant, r.bout_id, r.page_id, r.location or "", r.result) for r in found) == [("u/1", "a", 2, "Hall", "win"), ("u/1", "b", 2, "", "win")]
