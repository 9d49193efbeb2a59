"""Reading the stored input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENVELOPES = "purchase_envelopes"
RUN_OFFSETS = "run_offsets"
RECORD_FILES = "record_files"
RECORD_VERDICTS = "record_verdicts"
LEDGER_HISTORY = "ledger_history"
DECISION_CODES = "decision_codes"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from data folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
