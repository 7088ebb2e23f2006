"""Sales reports over the order export.

Every report reads the raw export tables as they arrive: order headers carry
exact repeated rows (the same order exported twice), detail lines carry
repeats that all count, and references may dangle. Line amounts are exact
decimals (see ``functions.money``). Each report is one lazy plan:

* detail lines are aggregated per order before they meet the headers
  (partial aggregation, one shuffle on ``order_id``);
* headers are de-duplicated on ``order_id`` so the join reuses that
  partitioning instead of shuffling again;
* customers and employees join the headers before the lines do, so lines are
  shuffled once; Spark broadcasts the small fixed tables by their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.money import line_net, round_money
from tablecraft.operators.relational import (
    above_average,
    dedupe_copies,
    top_distinct_values,
    top_k,
    union_tagged,
)
from tablecraft.sources.tables import dealt, table

# Fixed countries of the two named continents; every other value (NULL and other
# spellings included) belongs to the default group.
EUROPE_COUNTRIES = ["UK", "Spain", "Sweden", "Germany", "Norway", "Denmark", "Netherlands", "Finland", "Italy", "France"]
AMERICA_COUNTRIES = ["USA", "Canada", "Brazil"]


# ---------------------------------------------------------------- operators

def distinct_orders(headers: DataFrame) -> DataFrame:
    """Order headers with exported copies removed (rows equal in order_id are copies)."""
    return dedupe_copies(headers, ["order_id"])


def with_net(details: DataFrame) -> DataFrame:
    return details.withColumn("net", line_net())


def subtotals_by_order(details: DataFrame, name: str = "subtotal", keep_decimal: bool = False) -> DataFrame:
    """round(sum(net), 2) per order; every detail row counts."""
    total = F.round(F.sum(line_net()), 2)
    return details.groupBy("order_id").agg((total if keep_decimal else total.cast("double")).alias(name))


def in_date_range(col: str, start: str, end: str):
    """Inclusive date range on a date column, as a pushed-down predicate."""
    return (F.col(col) >= F.lit(start).cast("date")) & (F.col(col) <= F.lit(end).cast("date"))


def quarter_label(col: str):
    return F.concat(F.lit("Qtr "), F.quarter(col).cast("string"))


# ---------------------------------------------------------------- reports

def order_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Subtotal of each order found in the detail lines, orphans included."""
    return subtotals_by_order(table(spark, folder, "order_details"))


def sales_by_year(spark: SparkSession, folder: str, start: str = "1996-12-24", end: str = "1997-09-30") -> DataFrame:
    """Orders shipped in [start, end] with their subtotal and ship year as text."""
    orders = distinct_orders(
        table(spark, folder, "order_headers").where(in_date_range("shipped_date", start, end)).select("order_id", "shipped_date")
    )
    subtotals = subtotals_by_order(table(spark, folder, "order_details"))
    return orders.join(subtotals, "order_id").select(
        "shipped_date", "order_id", "subtotal", F.lpad(F.year("shipped_date").cast("string"), 4, "0").alias("year")
    )


def _shipped_orders_with_employee(spark: SparkSession, folder: str) -> DataFrame:
    orders = distinct_orders(
        table(spark, folder, "order_headers")
        .where(F.col("shipped_date").isNotNull() & F.col("employee_id").isNotNull())
        .select("order_id", "employee_id", "ship_country", "shipped_date")
    )
    employees = table(spark, folder, "employees").select("employee_id", "first_name", "last_name")
    subtotals = subtotals_by_order(table(spark, folder, "order_details"), keep_decimal=True)
    return orders.join(subtotals, "order_id").join(employees, "employee_id")


def employee_country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of order subtotals per employee name and ship country, shipped orders only."""
    return (
        _shipped_orders_with_employee(spark, folder)
        .groupBy("first_name", "last_name", "ship_country")
        .agg(F.sum("subtotal").cast("double").alias("sales_amount"))
    )


def employee_order_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shipped order with its employee's name and subtotal."""
    return _shipped_orders_with_employee(spark, folder).select(
        "ship_country", "last_name", "first_name", "shipped_date", "order_id", F.col("subtotal").cast("double").alias("sales_amount")
    )


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "products").where(F.col("discontinued") == 0).select("product_id", "product_name")


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    products = table(spark, folder, "products")
    categories = table(spark, folder, "categories").select("category_id", "category_name")
    return products.where(F.col("discontinued") == 0).join(categories, "category_id").select(*products.columns, "category_name")


def extended_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Detail lines with product name and round(net, 2); repeats stay."""
    products = table(spark, folder, "products").select("product_id", "product_name")
    return (
        table(spark, folder, "order_details")
        .join(products, "product_id")
        .select(
            "order_id", "product_id", "product_name", "unit_price", "quantity", "discount",
            round_money(line_net()).alias("extended_price"),
        )
    )


def _year_lines(spark: SparkSession, folder: str, date_col: str, year: int, order_cols: list[str], customers: DataFrame | None = None) -> DataFrame:
    """Detail lines of orders whose ``date_col`` lies in ``year``, joined to their product, and to their customer if wanted.

    Customers join the few headers, so the many lines are shuffled once.
    """
    orders = distinct_orders(
        table(spark, folder, "order_headers")
        .where(in_date_range(date_col, f"{year}-01-01", f"{year}-12-31"))
        .select("order_id", *order_cols)
    )
    if customers is not None:
        orders = orders.join(customers, "customer_id")
    products = table(spark, folder, "products").select("product_id", "product_name", "category_id")
    return table(spark, folder, "order_details").join(orders, "order_id").join(products, "product_id")


def category_product_sales(spark: SparkSession, folder: str, year: int = 1997) -> DataFrame:
    """Sum of rounded line amounts per category and product name, by order date."""
    categories = table(spark, folder, "categories").select("category_id", "category_name")
    return (
        _year_lines(spark, folder, "order_date", year, [])
        .join(categories, "category_id")
        .groupBy("category_id", "category_name", "product_name")
        .agg(F.sum(F.round(line_net(), 2)).cast("double").alias("product_sales"))
    )


def category_product_sales_distinct(spark: SparkSession, folder: str, year: int = 1997) -> DataFrame:
    """As ``category_product_sales`` with repeated order lines counted once.

    Lines are reduced before they get their product's name, when they are a few
    numbers each, and in tasks whose size doesn't grow with the table.
    """
    orders = distinct_orders(table(spark, folder, "order_headers").where(in_date_range("order_date", f"{year}-01-01", f"{year}-12-31")).select("order_id"))
    details = table(spark, folder, "order_details")
    line = ["order_id", "product_id", "unit_price", "quantity", "discount"]
    lines = dealt(details.select(line).join(orders, "order_id"), details.count(), "order_id").dropDuplicates(line)
    lines = lines.withColumn("extended_price", F.round(line_net(), 2))
    products = table(spark, folder, "products").select("product_id", "product_name", "category_id").dropDuplicates(["product_id", "product_name"])
    categories = table(spark, folder, "categories").select("category_id", "category_name")
    return (
        lines.join(products, "product_id").join(categories, "category_id")
        .groupBy("category_id", "category_name", "product_name")
        .agg(F.sum("extended_price").cast("double").alias("product_sales"))
    )


def category_quarter_product_sales(spark: SparkSession, folder: str, year: int = 1997) -> DataFrame:
    """round(sum(net), 2) per category, product name and ship quarter."""
    categories = table(spark, folder, "categories").select("category_id", "category_name")
    return (
        _year_lines(spark, folder, "shipped_date", year, ["shipped_date"])
        .join(categories, "category_id")
        .groupBy("category_name", "product_name", quarter_label("shipped_date").alias("shipped_quarter"))
        .agg(round_money(F.sum(line_net())).alias("product_sales"))
        .select("category_name", "product_name", "product_sales", "shipped_quarter")
    )


def category_quarter_sales(spark: SparkSession, folder: str, year: int = 1997) -> DataFrame:
    """round(sum(net), 2) per category and ship quarter, from unrounded lines."""
    categories = table(spark, folder, "categories").select("category_id", "category_name")
    return (
        _year_lines(spark, folder, "shipped_date", year, ["shipped_date"])
        .join(categories, "category_id")
        .groupBy("category_name", quarter_label("shipped_date").alias("shipped_quarter"))
        .agg(round_money(F.sum(line_net())).alias("product_sales"))
        .select("category_name", "product_sales", "shipped_quarter")
    )


def quarterly_customer_orders(spark: SparkSession, folder: str, year: int = 1997) -> DataFrame:
    """Rounded line sums per product name and customer company, one column per order quarter."""
    customers = table(spark, folder, "customers").select("customer_id", "company_name")
    lines = _year_lines(spark, folder, "order_date", year, ["order_date", "customer_id"], customers)
    amount = F.round(line_net(), 2)
    quarters = [
        F.coalesce(F.sum(F.when(F.quarter("order_date") == q, amount)), F.lit(0)).cast("double").alias(f"qtr_{q}")
        for q in range(1, 5)
    ]
    return (
        lines.groupBy("product_name", "company_name")
        .agg(*quarters)
        .select("product_name", "company_name", F.lit(year).alias("order_year"), *[f"qtr_{q}" for q in range(1, 5)])
    )


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Six-table invoice detail with the unrounded line amount."""
    orders = distinct_orders(table(spark, folder, "order_headers"))
    customers = table(spark, folder, "customers").select(
        "customer_id", F.col("company_name").alias("customer_company_name"),
        "address", "city", "region", "postal_code", "country",
    )
    employees = (
        table(spark, folder, "employees").select(
            "employee_id", F.concat_ws(" ", "first_name", "last_name").alias("sales_person")
        )
    )
    products = table(spark, folder, "products").select("product_id", "product_name")
    headers = orders.join(customers, "customer_id").join(employees, "employee_id")
    return (
        table(spark, folder, "order_details")
        .join(headers, "order_id")
        .join(products, "product_id")
        .select(
            "ship_name", "ship_address", "ship_city", "ship_region", "ship_postal_code", "ship_country",
            "customer_id", "customer_company_name", "address", "city", "region", "postal_code", "country",
            "sales_person", "order_id", "order_date", "required_date", "shipped_date", "ship_via",
            "product_id", "product_name", "unit_price", "quantity", "discount",
            line_net().cast("double").alias("extended_price"), "freight",
        )
    )


def supplier_continent(col: str = "country"):
    return (
        F.when(F.col(col).isin(EUROPE_COUNTRIES), F.lit("Europe"))
        .when(F.col(col).isin(AMERICA_COUNTRIES), F.lit("America"))
        .otherwise(F.lit("Asia-Pacific"))
    )


def stock_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Units in stock per category and supplier continent (first matching rule wins)."""
    suppliers = table(spark, folder, "suppliers").select("supplier_id", "country")
    categories = table(spark, folder, "categories").select("category_id", "category_name")
    return (
        table(spark, folder, "products")
        .join(suppliers, "supplier_id")
        .join(categories, "category_id")
        .groupBy(F.col("category_name").alias("product_category"), supplier_continent().alias("supplier_continent"))
        .agg(F.sum("units_in_stock").cast("bigint").alias("units_in_stock"))
    )


def ten_most_expensive_ties(spark: SparkSession, folder: str) -> DataFrame:
    products = table(spark, folder, "products").select("product_id", "product_name", "unit_price")
    return top_distinct_values(products, "unit_price", 10).select(
        "product_id", F.col("product_name").alias("ten_most_expensive_products"), "unit_price"
    )


def ten_most_expensive(spark: SparkSession, folder: str) -> DataFrame:
    products = table(spark, folder, "products").where(F.col("unit_price").isNotNull())
    return top_k(products, [F.col("unit_price").desc(), F.col("product_id")], 10).select(
        F.col("product_name").alias("ten_most_expensive_products"), "unit_price"
    )


def city_contacts(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["city", "company_name", "contact_name"]
    return union_tagged(
        {
            "customers": table(spark, folder, "customers").select(*cols),
            "suppliers": table(spark, folder, "suppliers").select(*cols),
        },
        "relationship",
    )


def products_above_average(spark: SparkSession, folder: str) -> DataFrame:
    products = table(spark, folder, "products").select("product_id", "product_name", "unit_price")
    return above_average(products, "unit_price")


def employee_hierarchy_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose manager reference dangles or points at themselves."""
    emp = table(spark, folder, "employees").select("employee_id", "reports_to").where(F.col("reports_to").isNotNull())
    managers = table(spark, folder, "employees").select(F.col("employee_id").alias("reports_to")).distinct()
    missing = emp.join(managers, "reports_to", "left_anti").withColumn("problem", F.lit("missing_manager"))
    self_managed = emp.where(F.col("reports_to") == F.col("employee_id")).withColumn("problem", F.lit("self_manager"))
    return missing.unionByName(self_managed).select("employee_id", "reports_to", "problem")


# ---------------------------------------------------------------- DuckDB statements of the same reports

_NET_SQL = (
    "(round(d.unit_price::DOUBLE, 2)::DECIMAL(12,2) * d.quantity::DECIMAL(6,0)"
    " * (1 - round(d.discount::DOUBLE, 2)::DECIMAL(4,2)))"
)
_ORDERS_SQL = "(SELECT DISTINCT * FROM order_headers)"

ORDER_SUBTOTALS_SQL = f"""
SELECT d.order_id, round(sum({_NET_SQL}), 2)::DOUBLE AS subtotal
FROM order_details d GROUP BY d.order_id
"""

SALES_BY_YEAR_SQL = f"""
WITH s AS (SELECT d.order_id, round(sum({_NET_SQL}), 2) AS subtotal FROM order_details d GROUP BY 1)
SELECT o.shipped_date, o.order_id, s.subtotal::DOUBLE AS subtotal, strftime(o.shipped_date, '%Y') AS year
FROM {_ORDERS_SQL} o JOIN s ON o.order_id = s.order_id
WHERE o.shipped_date BETWEEN DATE '1996-12-24' AND DATE '1997-09-30'
"""

_EMPLOYEE_ORDERS_SQL = f"""
WITH s AS (SELECT d.order_id, round(sum({_NET_SQL}), 2) AS subtotal FROM order_details d GROUP BY 1)
SELECT o.order_id, o.ship_country, o.shipped_date, e.first_name, e.last_name, s.subtotal
FROM {_ORDERS_SQL} o JOIN s ON o.order_id = s.order_id JOIN employees e ON e.employee_id = o.employee_id
WHERE o.shipped_date IS NOT NULL
"""

EMPLOYEE_COUNTRY_SALES_SQL = f"""
SELECT first_name, last_name, ship_country, sum(subtotal)::DOUBLE AS sales_amount
FROM ({_EMPLOYEE_ORDERS_SQL}) GROUP BY ALL
"""

EMPLOYEE_ORDER_SALES_SQL = f"""
SELECT ship_country, last_name, first_name, shipped_date, order_id, subtotal::DOUBLE AS sales_amount
FROM ({_EMPLOYEE_ORDERS_SQL})
"""

CURRENT_PRODUCTS_SQL = "SELECT product_id, product_name FROM products WHERE discontinued = 0"

PRODUCT_CATALOG_SQL = """
SELECT p.*, c.category_name FROM products p JOIN categories c ON p.category_id = c.category_id
WHERE p.discontinued = 0
"""

EXTENDED_LINES_SQL = f"""
SELECT d.order_id, d.product_id, p.product_name, d.unit_price, d.quantity, d.discount,
       round({_NET_SQL}, 2)::DOUBLE AS extended_price
FROM order_details d JOIN products p ON p.product_id = d.product_id
"""

CATEGORY_PRODUCT_SALES_SQL = f"""
SELECT c.category_id, c.category_name, p.product_name, sum(round({_NET_SQL}, 2))::DOUBLE AS product_sales
FROM order_details d JOIN {_ORDERS_SQL} o ON o.order_id = d.order_id
JOIN products p ON p.product_id = d.product_id JOIN categories c ON c.category_id = p.category_id
WHERE o.order_date BETWEEN DATE '1997-01-01' AND DATE '1997-12-31'
GROUP BY ALL
"""

CATEGORY_PRODUCT_SALES_DISTINCT_SQL = f"""
WITH lines AS (
  SELECT DISTINCT d.order_id, d.product_id, p.product_name, d.unit_price, d.quantity, d.discount,
         round({_NET_SQL}, 2) AS extended_price, p.category_id
  FROM order_details d JOIN products p ON p.product_id = d.product_id)
SELECT c.category_id, c.category_name, l.product_name, sum(l.extended_price)::DOUBLE AS product_sales
FROM lines l JOIN {_ORDERS_SQL} o ON o.order_id = l.order_id JOIN categories c ON c.category_id = l.category_id
WHERE o.order_date BETWEEN DATE '1997-01-01' AND DATE '1997-12-31'
GROUP BY ALL
"""

CATEGORY_QUARTER_PRODUCT_SALES_SQL = f"""
SELECT c.category_name, p.product_name, round(sum({_NET_SQL}), 2)::DOUBLE AS product_sales,
       'Qtr ' || quarter(o.shipped_date) AS shipped_quarter
FROM order_details d JOIN {_ORDERS_SQL} o ON o.order_id = d.order_id
JOIN products p ON p.product_id = d.product_id JOIN categories c ON c.category_id = p.category_id
WHERE o.shipped_date BETWEEN DATE '1997-01-01' AND DATE '1997-12-31'
GROUP BY c.category_name, p.product_name, shipped_quarter
"""

CATEGORY_QUARTER_SALES_SQL = f"""
SELECT c.category_name, round(sum({_NET_SQL}), 2)::DOUBLE AS product_sales,
       'Qtr ' || quarter(o.shipped_date) AS shipped_quarter
FROM order_details d JOIN {_ORDERS_SQL} o ON o.order_id = d.order_id
JOIN products p ON p.product_id = d.product_id JOIN categories c ON c.category_id = p.category_id
WHERE o.shipped_date BETWEEN DATE '1997-01-01' AND DATE '1997-12-31'
GROUP BY c.category_name, shipped_quarter
"""

QUARTERLY_CUSTOMER_ORDERS_SQL = f"""
SELECT p.product_name, cu.company_name, 1997 AS order_year,
  coalesce(sum(CASE WHEN quarter(o.order_date) = 1 THEN round({_NET_SQL}, 2) END), 0)::DOUBLE AS qtr_1,
  coalesce(sum(CASE WHEN quarter(o.order_date) = 2 THEN round({_NET_SQL}, 2) END), 0)::DOUBLE AS qtr_2,
  coalesce(sum(CASE WHEN quarter(o.order_date) = 3 THEN round({_NET_SQL}, 2) END), 0)::DOUBLE AS qtr_3,
  coalesce(sum(CASE WHEN quarter(o.order_date) = 4 THEN round({_NET_SQL}, 2) END), 0)::DOUBLE AS qtr_4
FROM order_details d JOIN {_ORDERS_SQL} o ON o.order_id = d.order_id
JOIN products p ON p.product_id = d.product_id JOIN customers cu ON cu.customer_id = o.customer_id
WHERE o.order_date BETWEEN DATE '1997-01-01' AND DATE '1997-12-31'
GROUP BY p.product_name, cu.company_name
"""

INVOICE_LINES_SQL = f"""
SELECT o.ship_name, o.ship_address, o.ship_city, o.ship_region, o.ship_postal_code, o.ship_country,
  o.customer_id, cu.company_name AS customer_company_name, cu.address, cu.city, cu.region, cu.postal_code, cu.country,
  concat_ws(' ', e.first_name, e.last_name) AS sales_person, o.order_id, o.order_date, o.required_date, o.shipped_date,
  o.ship_via, d.product_id, p.product_name, d.unit_price, d.quantity, d.discount, ({_NET_SQL})::DOUBLE AS extended_price,
  o.freight
FROM order_details d JOIN {_ORDERS_SQL} o ON o.order_id = d.order_id
JOIN customers cu ON cu.customer_id = o.customer_id JOIN employees e ON e.employee_id = o.employee_id
JOIN products p ON p.product_id = d.product_id
"""

STOCK_BY_CONTINENT_SQL = """
SELECT c.category_name AS product_category,
  CASE WHEN s.country IN ('UK','Spain','Sweden','Germany','Norway','Denmark','Netherlands','Finland','Italy','France')
       THEN 'Europe' WHEN s.country IN ('USA','Canada','Brazil') THEN 'America' ELSE 'Asia-Pacific' END AS supplier_continent,
  sum(p.units_in_stock)::BIGINT AS units_in_stock
FROM products p JOIN suppliers s ON s.supplier_id = p.supplier_id JOIN categories c ON c.category_id = p.category_id
GROUP BY ALL
"""

TEN_MOST_EXPENSIVE_TIES_SQL = """
SELECT product_id, product_name AS ten_most_expensive_products, unit_price FROM products
WHERE unit_price IN (SELECT DISTINCT unit_price FROM products WHERE unit_price IS NOT NULL ORDER BY 1 DESC LIMIT 10)
"""

CITY_CONTACTS_SQL = """
SELECT city, company_name, contact_name, 'customers' AS relationship FROM customers
UNION
SELECT city, company_name, contact_name, 'suppliers' FROM suppliers
"""

PRODUCTS_ABOVE_AVERAGE_SQL = """
SELECT product_id, product_name, unit_price FROM products WHERE unit_price > (SELECT avg(unit_price) FROM products)
"""

EMPLOYEE_HIERARCHY_AUDIT_SQL = """
SELECT employee_id, reports_to, 'missing_manager' AS problem FROM employees
WHERE reports_to IS NOT NULL AND reports_to NOT IN (SELECT employee_id FROM employees)
UNION ALL
SELECT employee_id, reports_to, 'self_manager' FROM employees WHERE reports_to = employee_id
"""


CATEGORY_STOCK_LIST_SQL = """
SELECT DISTINCT c.category_name, p.product_name, p.quantity_per_unit, p.units_in_stock, p.discontinued
FROM products p JOIN categories c USING (category_id)
WHERE p.discontinued = 0
"""


def category_stock_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct current products per category with pack size and units in stock."""
    products = table(spark, folder, "products").where(F.col("discontinued") == 0)
    categories = table(spark, folder, "categories").select("category_id", "category_name")
    return products.join(categories, "category_id").select("category_name", "product_name", "quantity_per_unit", "units_in_stock", "discontinued").distinct()
