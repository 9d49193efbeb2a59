"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a table, which is written
and read again before the next one starts, so a failed run loses one stage at
most. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontaminate import decontaminate_stage
from ledgerline.llm.language import keep_known_languages
from ledgerline.llm.packing import pack_stage
from ledgerline.llm.secrets import redact_stage
from ledgerline.llm.set_join import deduplicate_stage
from ledgerline.llm.tables import materialize

STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", deduplicate_stage),
    ("benchmark_passages", decontaminate_stage),
    ("secrets", redact_stage),
    ("packing", pack_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
