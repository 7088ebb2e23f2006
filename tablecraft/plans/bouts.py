"""Bout reports: who competes most, where, and with which results.

A bout is one event row: bout id ``event_id``, participant ``user_id``,
opponent the integer ``k`` of the JSON ``props``, result ``event_type`` and
location ``event_id mod 37`` (0 means no location). Counts are grouped
aggregations with map-side combine; distinct counts are planned by Spark as
a two-level aggregation keyed by the distinct value, so a participant with a
third of all bouts is still spread over many tasks. Top-k reports use
``orderBy().limit()``, which Spark runs as a per-partition top-k and a small
merge; ties at the cut-off are broken by the smaller key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.tables import table

LOCATIONS = 37
TOP_PARTICIPANTS = 5
TOP_LOCATIONS = 10


def bouts(spark: SparkSession, folder: str) -> DataFrame:
    e = table(spark, folder, "events")
    return e.select(
        F.col("event_id").alias("bout_id"),
        F.col("user_id").alias("participant"),
        F.get_json_object("props", "$.k").cast("int").alias("opponent"),
        F.col("event_type").alias("result"),
        (F.col("event_id") % LOCATIONS).cast("int").alias("location"),
    )


def most_active_participants(spark: SparkSession, folder: str, k: int = TOP_PARTICIPANTS) -> DataFrame:
    counts = bouts(spark, folder).groupBy("participant").agg(F.count(F.lit(1)).alias("bouts"))
    return counts.orderBy(F.col("bouts").desc(), F.col("participant").asc_nulls_last()).limit(k)


def top_locations(spark: SparkSession, folder: str, k: int = TOP_LOCATIONS) -> DataFrame:
    b = bouts(spark, folder).where(F.col("location") != 0)
    counts = b.groupBy("location").agg(F.count(F.lit(1)).alias("bouts"), F.countDistinct("participant").alias("participants"))
    return counts.orderBy(F.col("bouts").desc(), F.col("location").asc()).limit(k)


def results_by_participant(spark: SparkSession, folder: str) -> DataFrame:
    return bouts(spark, folder).groupBy("participant", "result").agg(F.countDistinct("bout_id").alias("bouts"))


_BOUTS_SQL = """
WITH bouts AS (
  SELECT event_id AS bout_id, user_id AS participant, CAST(json_extract_string(props, '$.k') AS INT) AS opponent,
         event_type AS result, (event_id % 37)::INT AS location
  FROM events
)
"""

MOST_ACTIVE_PARTICIPANTS_SQL = _BOUTS_SQL + """
SELECT participant, count(*) AS bouts FROM bouts GROUP BY participant ORDER BY bouts DESC, participant ASC NULLS LAST LIMIT 5
"""

TOP_LOCATIONS_SQL = _BOUTS_SQL + """
SELECT location, count(*) AS bouts, count(DISTINCT participant) AS participants
FROM bouts WHERE location <> 0 GROUP BY location ORDER BY bouts DESC, location LIMIT 10
"""

RESULTS_BY_PARTICIPANT_SQL = _BOUTS_SQL + """
SELECT participant, result, count(DISTINCT bout_id) AS bouts FROM bouts GROUP BY participant, result
"""
