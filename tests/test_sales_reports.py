import pytest

from tablecraft.plans import sales
from tests.oracle import assert_matches

REPORTS = [
    (sales.order_subtotals, sales.ORDER_SUBTOTALS_SQL),
    (sales.sales_by_year, sales.SALES_BY_YEAR_SQL),
    (sales.employee_country_sales, sales.EMPLOYEE_COUNTRY_SALES_SQL),
    (sales.employee_order_sales, sales.EMPLOYEE_ORDER_SALES_SQL),
    (sales.current_products, sales.CURRENT_PRODUCTS_SQL),
    (sales.product_catalog, sales.PRODUCT_CATALOG_SQL),
    (sales.extended_lines, sales.EXTENDED_LINES_SQL),
    (sales.category_product_sales, sales.CATEGORY_PRODUCT_SALES_SQL),
    (sales.category_product_sales_distinct, sales.CATEGORY_PRODUCT_SALES_DISTINCT_SQL),
    (sales.category_quarter_product_sales, sales.CATEGORY_QUARTER_PRODUCT_SALES_SQL),
    (sales.category_quarter_sales, sales.CATEGORY_QUARTER_SALES_SQL),
    (sales.quarterly_customer_orders, sales.QUARTERLY_CUSTOMER_ORDERS_SQL),
    (sales.invoice_lines, sales.INVOICE_LINES_SQL),
    (sales.stock_by_continent, sales.STOCK_BY_CONTINENT_SQL),
    (sales.ten_most_expensive_ties, sales.TEN_MOST_EXPENSIVE_TIES_SQL),
    (sales.city_contacts, sales.CITY_CONTACTS_SQL),
    (sales.products_above_average, sales.PRODUCTS_ABOVE_AVERAGE_SQL),
    (sales.employee_hierarchy_audit, sales.EMPLOYEE_HIERARCHY_AUDIT_SQL),
]


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, report, sql):
    folder = request.getfixturevalue(which)
    assert_matches(report(spark, folder), folder, sql)


def test_ten_most_expensive_is_bounded_top(spark, mid_dir):
    rows = sales.ten_most_expensive(spark, mid_dir).collect()
    prices = sorted((r.unit_price for r in rows), reverse=True)
    all_prices = sorted(
        (r.unit_price for r in spark.read.parquet(f"{mid_dir}/products.parquet").collect() if r.unit_price is not None),
        reverse=True,
    )
    assert prices == all_prices[:10]
