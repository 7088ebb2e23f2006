"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a frame. What it returns is
written to the shared folder and read again as the next stage's documents, so a
stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.llm.exact_dedup import drop_copies
from tablecraft.llm.frames import documents
from tablecraft.llm.mixing import draw_mix
from tablecraft.llm.packing import pack_corpus
from tablecraft.llm.simhash import drop_similar
from tablecraft.llm.toxicity import drop_toxic
from tablecraft.sources.tables import stored

STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_similar),
    ("source mix", draw_mix),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table: token ids and their places in the packed sequences."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
