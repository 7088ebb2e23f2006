"""Fixed-width health-survey decoding, loading and search.

The layout table drives everything: kept fields are sliced from each record
in one projection (no per-row Python), typed by their value type, and a
record with an unreadable numeric or date field goes to a reject table with
the failing field names. Documents get consecutive ids in line order, by
block offsets rather than a global sort (see ``assign_consecutive_ids``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.fixed_width import DIGITS, SPARK_TYPES, Field, parse_field, parse_mmddyyyy, raw_field
from tablecraft.operators.windows import assign_consecutive_ids
from tablecraft.session import path_exists, stable_folder
from tablecraft.sources.tables import spread, stored, table

# Survey code labels; codes for "don't know" and "refused" map to NULL.
GENERAL_HEALTH_LABELS = {"1": "Excellent", "2": "Very good", "3": "Good", "4": "Fair", "5": "Poor", "7": None, "9": None}
SEX_LABELS = {"1": "Male", "2": "Female", "9": None}


def kept_fields(layout: DataFrame) -> list[Field]:
    """The layout's kept fields in question order (metadata: one row per field of a record)."""
    rows = layout.where(F.col("keep") == "Yes").orderBy("question").collect()
    return [Field(r.variable_name, r.start_column, r.field_length, r.value_type, r.implied_decimals or 0) for r in rows]


def decode_records(lines: DataFrame, fields: list[Field], record: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Typed field columns plus ``__bad``: names of kept fields that could not be read."""
    values, bad = [], []
    for f in fields:
        value, is_bad = parse_field(raw_field(record, f.start, f.length), f)
        values.append(value.cast(SPARK_TYPES[f.value_type]).alias(f.name))
        bad.append(F.when(is_bad, F.lit(f.name)))
    return lines.select(*(keep or ["line_id"]), *values, F.array_compact(F.array(*bad)).alias("__bad"))


def accepted_and_rejected(decoded: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    accepted = decoded.where(F.size("__bad") == 0).drop("__bad")
    rejected = decoded.where(F.size("__bad") > 0).select(*key, F.col("__bad").alias("bad_fields"))
    return accepted, rejected


def survey_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted decoded lines (no ids): the searchable documents."""
    fields = kept_fields(table(spark, folder, "survey_layout"))
    accepted, _ = accepted_and_rejected(decode_records(spread(table(spark, folder, "survey_lines")), fields), ["line_id"])
    return accepted


def decode_survey_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Decode every line, write documents as JSON and rejects beside them, replacing the previous load.

    Returns the documents read back with their schema, so later steps start
    from the written files rather than recomputing the decode.
    """
    target = target or stable_folder(spark, "survey_load", folder)
    fields = kept_fields(table(spark, folder, "survey_layout"))
    decoded = stored(decode_records(spread(table(spark, folder, "survey_lines")), fields), "decoded-survey")
    accepted, rejected = accepted_and_rejected(decoded, ["line_id"])
    docs = assign_consecutive_ids(accepted, "line_id", "doc_id").select("doc_id", "line_id", *[f.name for f in fields])
    schema = docs.schema
    docs.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(f"{target}/documents")
    rejected.write.mode("overwrite").json(f"{target}/rejects")
    return spark.read.schema(schema).json(f"{target}/documents")


LOADED_CHUNKS = "source_file string, first_id long, lines long, attempt string"


def survey_incremental_load(
    spark: SparkSession, folder: str, target: str | None = None, stop_after_chunks: int | None = None, chunks_at_once: int = 200
) -> DataFrame:
    """Load chunk files in name order, continuing ids across chunks and resuming after a stop.

    Pending chunks are loaded ``chunks_at_once`` at a time. A job decodes such a
    group into a folder of its own and numbers the accepted lines within their
    chunk. A record per chunk then makes it part of the load: it names the chunk's
    first id and that folder. Lines without a record don't count, so a stop at any
    point neither loses nor repeats a line, and a restart decodes again no more
    than the group that was cut short. Progress belongs to one input folder.
    ``stop_after_chunks`` ends a run early, as an interruption would.
    """
    target = target or stable_folder(spark, "survey_incremental", folder)
    fields = kept_fields(table(spark, folder, "survey_layout"))
    lines = table(spark, folder, "survey_lines")
    loaded = _loaded_chunks(spark, target)
    next_id = loaded.agg(F.coalesce(F.max(F.col("first_id") + F.col("lines")), F.lit(1))).first()[0]
    pending = lines.select("source_file").distinct().join(loaded, "source_file", "left_anti").orderBy("source_file")
    chunks = [r[0] for r in pending.collect()][:stop_after_chunks]
    for group in batched(chunks, chunks_at_once):
        next_id = _load_chunks(lines.where(F.col("source_file").isin(*group)), fields, group, next_id, target)
    if not path_exists(spark, f"{target}/documents"):
        return spark.createDataFrame([], "line_id bigint, source_file string, doc_id bigint")
    documents = spark.read.parquet(f"{target}/documents").select("line_id", "source_file", "number", F.col("attempt").cast("string"))
    records = _loaded_chunks(spark, target)
    return documents.join(records, ["source_file", "attempt"]).select("line_id", "source_file", (F.col("first_id") + F.col("number") - 1).alias("doc_id"))


def _load_chunks(lines: DataFrame, fields: list[Field], chunks: Sequence[str], next_id: int, target: str) -> int:
    """Decodes and records some chunks; returns the id after their last."""
    spark, attempt = lines.sparkSession, uuid.uuid4().hex
    decoded = stored(decode_records(lines, fields, keep=["line_id", "source_file"]), "decoded-chunks")
    accepted, rejected = accepted_and_rejected(decoded, ["line_id", "source_file"])
    in_chunk = Window.partitionBy("source_file").orderBy("line_id")
    accepted.withColumn("number", F.row_number().over(in_chunk)).write.parquet(f"{target}/documents/attempt={attempt}")
    rejected.write.parquet(f"{target}/rejects/attempt={attempt}")
    counts = {r["source_file"]: r["count"] for r in accepted.groupBy("source_file").count().collect()}
    records = []
    for chunk in chunks:
        records.append((chunk, next_id, counts.get(chunk, 0), attempt))
        next_id += counts.get(chunk, 0)
    spark.createDataFrame(records, LOADED_CHUNKS).coalesce(1).write.mode("append").parquet(f"{target}/chunks")
    return next_id


def _loaded_chunks(spark: SparkSession, target: str) -> DataFrame:
    if not path_exists(spark, f"{target}/chunks"):
        return spark.createDataFrame([], LOADED_CHUNKS)
    return spark.read.schema(LOADED_CHUNKS).parquet(f"{target}/chunks")


def survey_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Readable, safe column names from field descriptions, with collisions flagged."""
    layout = table(spark, folder, "survey_layout").where(F.col("keep") == "Yes")
    name = F.col("description")
    name = F.regexp_replace(name, r"\|>", "")
    name = F.regexp_replace(name, ">", "GT")
    name = F.regexp_replace(name, r"[()\-/#]", "")
    name = F.regexp_replace(name, " ", "_")
    named = layout.select("variable_name", name.alias("column_name"))
    # the window runs over the kept layout rows only
    return named.withColumn("collision", F.count(F.lit(1)).over(Window.partitionBy("column_name")) > 1)


def survey_interview_dates(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_field("record", 19, 8)
    lines = table(spark, folder, "survey_lines").select("line_id", raw.alias("raw_date"))
    return lines.withColumn("interview_date", parse_mmddyyyy(F.col("raw_date"))).withColumn(
        "valid", F.when(F.col("raw_date").isNotNull(), F.col("interview_date").isNotNull())
    )


def survey_state_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """State code (characters 1-2) with the name of the matching nation; unmatched codes stay."""
    raw = raw_field("record", 1, 2)
    lines = table(spark, folder, "survey_lines").select(
        "line_id", F.when(raw.rlike("^[0-9]+$"), raw.try_cast("int")).alias("state_code")
    )
    states = table(spark, folder, "nation").select(F.col("n_nationkey").alias("state_code"), F.col("n_name").alias("state_name"))
    return lines.join(states, "state_code", "left").select("line_id", "state_code", "state_name")


def recode(col: str, labels: dict[str, str | None]):
    """Code to label; listed codes mapped (possibly to NULL), other codes kept as text."""
    expr = F.col(col)
    for code, label in labels.items():
        expr = F.when(F.col(col) == F.lit(code), F.lit(label).cast("string")).otherwise(expr)
    return expr


def survey_recode(spark: SparkSession, folder: str) -> DataFrame:
    lines = table(spark, folder, "survey_lines").select(
        "line_id", raw_field("record", 65, 1).alias("genhlth_code"), raw_field("record", 72, 1).alias("sex_code")
    )
    return lines.select(
        "line_id", "genhlth_code", recode("genhlth_code", GENERAL_HEALTH_LABELS).alias("general_health"),
        "sex_code", recode("sex_code", SEX_LABELS).alias("sex"),
    )


def survey_exact_search(spark: SparkSession, folder: str, city: str = "Zürlingen", age: int = 45) -> DataFrame:
    """Whole-value, case-sensitive match on a keyword field plus a numeric match."""
    docs = survey_documents(spark, folder)
    return docs.where((F.col("CITYNAME") == F.lit(city)) & (F.col("AGE") == F.lit(age))).select("line_id")


def survey_bool_search(spark: SparkSession, folder: str) -> DataFrame:
    """Conjunction of exact matches and range bounds; NULL fails every test."""
    docs = survey_documents(spark, folder)
    cond = (
        (F.col("STATE") == 6) & (F.col("SEX") == 2) & F.col("AGE").between(30, 50) & (F.col("BMI") >= 25)
    )
    return docs.where(cond).select("line_id", "AGE", "BMI")


def survey_layout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept field: its decoded type, and its null share and distinct values over the lines that decode in full.

    All fields are counted in one pass, as (field, value) pairs that combine before the shuffle.
    """
    layout = table(spark, folder, "survey_layout").where(F.col("keep") == "Yes")
    fields = kept_fields(layout)
    accepted, _ = accepted_and_rejected(decode_records(table(spark, folder, "survey_lines"), fields), ["line_id"])
    cells = [F.struct(F.lit(f.name).alias("variable_name"), F.col(f.name).cast("string").alias("value")) for f in fields]
    pairs = accepted.select(F.explode(F.array(*cells)).alias("p"))
    values = pairs.groupBy("p.variable_name", "p.value").agg(F.count(F.lit(1)).alias("n"))
    stats = values.groupBy("variable_name").agg(
        F.sum("n").alias("documents"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"), F.count("value").alias("distinct_values")
    )
    decoded_type = F.create_map(*[F.lit(x) for pair in SPARK_TYPES.items() for x in pair])[F.col("value_type")]
    return layout.join(stats, "variable_name", "left").select(
        "question", "variable_name", decoded_type.alias("decoded_type"), F.coalesce("documents", F.lit(0)).alias("documents"),
        (F.col("nulls") / F.col("documents")).alias("null_share"), F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
    )


def state_health_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted share of people in fair or poor health per state, over lines with a state, a weight and a health answer."""
    raw = table(spark, folder, "survey_lines").select(
        raw_field("record", 1, 2).alias("state"), raw_field("record", 65, 1).alias("health"), raw_field("record", 159, 10).alias("weight")
    )
    lines = raw.where(F.col("state").rlike(DIGITS) & F.col("weight").rlike(DIGITS) & F.col("health").isin(*"12345"))
    weight = F.col("weight").cast("long")
    sums = lines.groupBy(F.col("state").cast("int").alias("state_code")).agg(
        F.count(F.lit(1)).alias("respondents"), F.sum(weight).alias("total"), F.sum(F.when(F.col("health").isin("4", "5"), weight).otherwise(0)).alias("unwell")
    )
    states = table(spark, folder, "nation").select(F.col("n_nationkey").alias("state_code"), F.col("n_name").alias("state_name"))
    share = F.when(F.col("total") > 0, F.col("unwell") / F.col("total"))
    return sums.join(states, "state_code", "left").select(
        "state_code", "state_name", "respondents", (F.col("total") / 1000).alias("weighted_respondents"), share.alias("fair_or_poor_share")
    )


STATE_HEALTH_ESTIMATES_SQL = """
WITH raw AS (
  SELECT trim(substr(record, 1, 2)) AS state, trim(substr(record, 65, 1)) AS health, trim(substr(record, 159, 10)) AS weight FROM survey_lines
),
good AS (
  SELECT state::INT AS state_code, health, weight::BIGINT AS w FROM raw
  WHERE regexp_full_match(state, '[0-9]+') AND regexp_full_match(weight, '[0-9]+') AND health IN ('1', '2', '3', '4', '5')
)
SELECT state_code, any_value(n_name) AS state_name, count(*) AS respondents, sum(w) / 1000 AS weighted_respondents,
       CASE WHEN sum(w) > 0 THEN coalesce(sum(w) FILTER (health IN ('4', '5')), 0) / sum(w) END AS fair_or_poor_share
FROM good LEFT JOIN nation ON n_nationkey = state_code GROUP BY state_code
"""
