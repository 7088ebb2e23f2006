"""Load the raw sales export into typed tables, with a key and reference audit.

Each source is read with its declared schema (so a type drift in the export
fails the read instead of loading silently), order headers lose their
exported copies, and the seven tables are written under the shared folder,
replacing the previous load. The audit reads the written tables back, so its
counts describe what was loaded. Each reference is checked by a left join
against the distinct parent keys (no row is multiplied), and a row with
several dangling references counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import stable_folder

# Declared column types of the export, as the source schema states them.
DECLARED = {
    "order_headers": "order_id bigint, customer_id string, employee_id int, order_date date, required_date date, "
    "shipped_date date, ship_via smallint, freight float, ship_name string, ship_address string, ship_city string, "
    "ship_region string, ship_postal_code string, ship_country string, loaded_at timestamp_ntz",
    "order_details": "order_id bigint, product_id int, unit_price float, quantity smallint, discount float",
    "products": "product_id int, product_name string, supplier_id int, category_id smallint, quantity_per_unit string, "
    "unit_price float, units_in_stock smallint, units_on_order smallint, reorder_level smallint, discontinued int",
    "categories": "category_id smallint, category_name string, description string, picture binary",
    "customers": "customer_id string, company_name string, contact_name string, contact_title string, address string, "
    "city string, region string, postal_code string, country string, phone string, fax string",
    "suppliers": "supplier_id int, company_name string, contact_name string, contact_title string, address string, "
    "city string, region string, postal_code string, country string, phone string, fax string, homepage string",
    "employees": "employee_id int, last_name string, first_name string, title string, title_of_courtesy string, "
    "birth_date date, hire_date date, address string, city string, region string, postal_code string, country string, "
    "home_phone string, extension string, notes string, reports_to int, photo_path string",
}

KEYS = {
    "order_headers": ["order_id"],
    "order_details": ["order_id", "product_id"],
    "products": ["product_id"],
    "categories": ["category_id"],
    "customers": ["customer_id"],
    "suppliers": ["supplier_id"],
    "employees": ["employee_id"],
}

# (child table, child column, parent table, parent column)
REFERENCES = [
    ("order_details", "order_id", "order_headers", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "employee_id", "employees", "employee_id"),
    ("employees", "reports_to", "employees", "employee_id"),
    ("products", "category_id", "categories", "category_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
]


def load_tables(spark: SparkSession, folder: str, target: str) -> dict[str, int]:
    """Read each source with its declared schema, write it under ``target``; returns rows read per table."""
    read = {}
    for name, ddl in DECLARED.items():
        src = spark.read.schema(ddl).parquet(f"{folder.rstrip('/')}/{name}.parquet")
        seen = Observation()
        src = src.observe(seen, F.count(F.lit(1)).alias("rows"))
        loaded = src.dropDuplicates() if name == "order_headers" else src
        loaded.write.mode("overwrite").parquet(f"{target}/{name}")
        read[name] = seen.get["rows"]
    return read


def _dangling_rows(name: str, tables: dict[str, DataFrame]) -> int:
    refs = [r for r in REFERENCES if r[0] == name]
    if not refs:
        return 0
    flagged = tables[name]
    for i, (_, col, parent, pcol) in enumerate(refs):
        keys = tables[parent].select(F.col(pcol).alias(f"__p{i}")).where(F.col(f"__p{i}").isNotNull()).distinct()
        flagged = flagged.join(keys, flagged[col] == keys[f"__p{i}"], "left").withColumn(
            f"__bad{i}", F.col(col).isNotNull() & F.col(f"__p{i}").isNull()
        )
    any_bad = reduce(lambda a, b: a | b, [F.col(f"__bad{i}") for i in range(len(refs))])
    return flagged.where(any_bad).count()


def load_sales_database(spark: SparkSession, folder: str) -> DataFrame:
    """Load the seven sales tables (replacing the previous load) and report rows, duplicate keys and orphans."""
    target = stable_folder(spark, "sales_database", folder)
    read = load_tables(spark, folder, target)
    tables = {name: spark.read.parquet(f"{target}/{name}") for name in DECLARED}
    report = []
    for name, df in tables.items():
        key = KEYS[name]
        dups = df.groupBy(*key).count().where(F.col("count") > 1).count()
        report.append((name, read[name], df.count(), dups, _dangling_rows(name, tables)))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_loaded bigint, duplicate_keys bigint, orphan_rows bigint")


LOAD_SALES_DATABASE_SQL = """
WITH oh AS (SELECT DISTINCT * FROM order_headers),
counts AS (
  SELECT 'order_headers' AS table_name, (SELECT count(*) FROM order_headers) AS rows_read, (SELECT count(*) FROM oh) AS rows_loaded,
    (SELECT count(*) FROM (SELECT order_id FROM oh GROUP BY order_id HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT count(*) FROM oh WHERE (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
        OR (employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))) AS orphan_rows
  UNION ALL
  SELECT 'order_details', (SELECT count(*) FROM order_details), (SELECT count(*) FROM order_details),
    (SELECT count(*) FROM (SELECT order_id, product_id FROM order_details GROUP BY ALL HAVING count(*) > 1)),
    (SELECT count(*) FROM order_details WHERE (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM oh WHERE order_id IS NOT NULL))
        OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)))
  UNION ALL
  SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM products),
    (SELECT count(*) FROM (SELECT product_id FROM products GROUP BY ALL HAVING count(*) > 1)),
    (SELECT count(*) FROM products WHERE (category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL))
        OR (supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)))
  UNION ALL
  SELECT 'categories', (SELECT count(*) FROM categories), (SELECT count(*) FROM categories),
    (SELECT count(*) FROM (SELECT category_id FROM categories GROUP BY ALL HAVING count(*) > 1)), 0
  UNION ALL
  SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM customers),
    (SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY ALL HAVING count(*) > 1)), 0
  UNION ALL
  SELECT 'suppliers', (SELECT count(*) FROM suppliers), (SELECT count(*) FROM suppliers),
    (SELECT count(*) FROM (SELECT supplier_id FROM suppliers GROUP BY ALL HAVING count(*) > 1)), 0
  UNION ALL
  SELECT 'employees', (SELECT count(*) FROM employees), (SELECT count(*) FROM employees),
    (SELECT count(*) FROM (SELECT employee_id FROM employees GROUP BY ALL HAVING count(*) > 1)),
    (SELECT count(*) FROM employees WHERE reports_to IS NOT NULL AND reports_to NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))
)
SELECT table_name, rows_read::BIGINT AS rows_read, rows_loaded::BIGINT AS rows_loaded, duplicate_keys::BIGINT AS duplicate_keys,
       orphan_rows::BIGINT AS orphan_rows FROM counts
"""
