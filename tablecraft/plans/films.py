"""Raw tab-separated film files: text staging tables, rejects, and a typed catalogue of titles with ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import fresh_folder
from tablecraft.sources.tables import table

BASICS = ["tconst", "title_type", "primary_title", "original_title", "is_adult", "start_year", "end_year", "runtime_minutes", "genres"]
RATINGS = ["tconst", "average_rating", "num_votes"]
FILES = {"title.basics": BASICS, "title.ratings": RATINGS}
WHOLE_NUMBERS = {"start_year", "end_year", "runtime_minutes", "num_votes"}
DIGITS, DECIMAL = r"\A[0-9]+\z", r"\A[0-9]+(\.[0-9]+)?\z"


def staged_lines(lines: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    """Lines of one kind of file, without headers: every field as text, and ``reason`` where the line is rejected."""
    cells = F.split("line", "\t", -1)
    fields = lines.where(F.startswith("file_name", F.lit(prefix)) & (cells[0] != "tconst")).select("line_id", "file_name", cells.alias("cells"))
    texts = fields.select("*", *[F.nullif(F.get("cells", F.lit(i)), F.lit("\\N")).alias(c) for i, c in enumerate(columns)])
    reason = F.when(F.size("cells") != len(columns), "field count").when(F.col("tconst").isNull(), "no title id")
    for c in columns:
        if c in WHOLE_NUMBERS or c == "average_rating":
            reason = reason.when(~F.col(c).rlike(DIGITS if c in WHOLE_NUMBERS else DECIMAL), f"{c} is no number")
    return texts.withColumn("reason", reason).drop("cells")


def load_film_catalog(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One typed row per title with its rating, if any. Of lines with one title id, the first counts.

    Staging tables (all columns text) and rejected lines are written under
    ``target``. Each file's lines must all be in one of them, or the load fails.
    """
    target = target or fresh_folder(spark, "film-catalog")
    lines = table(spark, folder, "film_lines")
    rejects, staging = [], {}
    for prefix, columns in FILES.items():
        staged = staged_lines(lines, prefix, columns)
        staged.where("reason IS NULL").drop("reason").write.parquet(f"{target}/{prefix}")
        staging[prefix] = spark.read.parquet(f"{target}/{prefix}")
        rejects.append(staged.where("reason IS NOT NULL").select("line_id", "file_name", "reason"))
    rejects[0].unionByName(rejects[1]).write.parquet(f"{target}/rejects")

    files = lines.where(F.split("line", "\t", -1)[0] != "tconst").select("file_name", F.lit(1).alias("n"))
    for part in (*staging.values(), spark.read.parquet(f"{target}/rejects")):
        files = files.unionByName(part.select("file_name", F.lit(-1).alias("n")))
    lost = files.groupBy("file_name").agg(F.sum("n").alias("lost")).where("lost <> 0").first()
    if lost:
        raise ValueError(f"{lost['lost']} lines of {lost['file_name']} are neither staged nor rejected")

    def first_lines(prefix: str) -> DataFrame:
        rest = F.struct(*FILES[prefix][1:])
        return staging[prefix].groupBy("tconst").agg(F.min_by(rest, "line_id").alias("first")).select("tconst", "first.*")

    ratings = first_lines("title.ratings").select("tconst", F.col("average_rating").cast("double"), F.col("num_votes").try_cast("long"))
    titles = first_lines("title.basics").select(
        "tconst", "title_type", "primary_title", "original_title", *[F.col(c).try_cast("int") for c in ("start_year", "end_year", "runtime_minutes")],
        F.split("genres", ",", -1).alias("genres"),
    )
    return titles.join(ratings, "tconst", "left")


LOAD_FILM_CATALOG_SQL = r"""
WITH cut AS (SELECT line_id, file_name, string_split(line, chr(9)) AS f FROM film_lines),
basics AS (
  SELECT line_id, list_transform(f, lambda x: nullif(x, '\N')) AS f FROM cut
  WHERE file_name LIKE 'title.basics%' AND f[1] <> 'tconst' AND len(f) = 9
),
good_basics AS (
  SELECT f FROM basics
  WHERE f[1] IS NOT NULL AND regexp_full_match(coalesce(f[6], '0') || coalesce(f[7], '0') || coalesce(f[8], '0'), '[0-9]+')
    AND f[6] IS DISTINCT FROM '' AND f[7] IS DISTINCT FROM '' AND f[8] IS DISTINCT FROM ''
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_id) = 1
),
ratings AS (
  SELECT line_id, list_transform(f, lambda x: nullif(x, '\N')) AS f FROM cut
  WHERE file_name LIKE 'title.ratings%' AND f[1] <> 'tconst' AND len(f) = 3
),
good_ratings AS (
  SELECT f FROM ratings
  WHERE f[1] IS NOT NULL AND regexp_full_match(coalesce(f[2], '0'), '[0-9]+(\.[0-9]+)?') AND regexp_full_match(coalesce(f[3], '0'), '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_id) = 1
)
SELECT b.f[1] AS tconst, b.f[2] AS title_type, b.f[3] AS primary_title, b.f[4] AS original_title, b.f[6]::INT AS start_year,
       b.f[7]::INT AS end_year, b.f[8]::INT AS runtime_minutes, string_split(b.f[9], ',') AS genres,
       r.f[2]::DOUBLE AS average_rating, r.f[3]::BIGINT AS num_votes
FROM good_basics b LEFT JOIN good_ratings r ON r.f[1] = b.f[1]
"""
