"""Relational database tables over JDBC: parallel reads, idempotent appends
and checked publishing.

Needs the database's JDBC driver on the classpath. Connection settings and
credentials come from the caller's configuration (a URL and a properties
dict) and are never logged.

* Reads are split into slices that the database evaluates: each slice is a
  predicate on a hash of the key modulo the slice count, so slices neither
  overlap nor miss rows, and each becomes one Spark partition.
* Appends are per run: the run's earlier rows are deleted first, so
  repeating a run replaces rather than doubles its rows.
* Publishing checks keys, text lengths and integer ranges with one Spark
  aggregate before anything is written, loads a staging table, and then
  swaps the rows into the target in one database transaction, keeping the
  table definition. A refused or failed publish leaves the target as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schema import MAX_CHARS, MAX_STORED_COUNT

# Hash the database applies to the key when slicing a read; {col} is the key.
DEFAULT_SLICE_HASH = "CRC32({col})"


def slice_predicates(column: str, slices: int, hash_sql: str = DEFAULT_SLICE_HASH) -> list:
    """Disjoint predicates covering every row: MOD(hash(key), n) = i, with
    NULL keys in slice 0."""
    h = hash_sql.format(col=column)
    preds = [f"MOD({h}, {slices}) = {i}" for i in range(slices)]
    preds[0] = f"({preds[0]}) OR {column} IS NULL"
    return preds


def read_sliced(
    spark: SparkSession, url: str, table: str, properties: dict, key: str, slices: int = 8,
    hash_sql: str = DEFAULT_SLICE_HASH,
) -> DataFrame:
    """Read a whole table in ``slices`` parallel, non-overlapping slices."""
    return spark.read.jdbc(url, table, predicates=slice_predicates(key, slices, hash_sql), properties=properties)


def read_ledger(spark: SparkSession, url: str, table: str, properties: dict, slices: int = 8) -> DataFrame:
    """The stored ledger exactly as stored, dup_count widened to BIGINT."""
    df = read_sliced(spark, url, table, properties, "id", slices)
    return df.select("id", "address1", "city", "postcode", "decision", F.col("dup_count").cast("long"))


def _execute(spark: SparkSession, url: str, properties: dict, statements: list) -> None:
    """Run SQL statements on the driver in one transaction."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def append_run(df: DataFrame, url: str, table: str, properties: dict, run_id: int) -> None:
    """Append one run's rows (``df`` holds a run_id column), replacing any
    rows an earlier attempt of the same run left behind."""
    spark = df.sparkSession
    _execute(spark, url, properties, [f"DELETE FROM {table} WHERE run_id = {int(run_id)}"])
    df.write.jdbc(url, table, mode="append", properties=properties)


def publish_checks(
    df: DataFrame, key: str | None, text_cols: list, int_cols: list, max_chars: int = MAX_CHARS,
    max_int: int = MAX_STORED_COUNT,
) -> dict:
    """One pass over ``df``: rows, ids on more than one row, texts over the
    limit and integers out of range. ``key`` None means the table has none."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.char_length(c) > max_chars).alias(f"_long_{c}") for c in text_cols]
    aggs += [F.count_if((F.col(c) > max_int) | (F.col(c) < -max_int - 1)).alias(f"_range_{c}") for c in int_cols]
    row = df.agg(*aggs).first()
    conflicting = 0
    if key is not None:
        conflicting = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).count()
    return {
        "rows": row["rows"],
        "conflicting_ids": conflicting,
        "over_limit": sum(row[f"_long_{c}"] for c in text_cols),
        "out_of_range": sum(row[f"_range_{c}"] for c in int_cols),
    }


def publish_checked(
    df: DataFrame, url: str, table: str, properties: dict, key: str | None, text_cols: list, int_cols: list,
    staging: str | None = None,
) -> dict:
    """Replace the rows of ``table`` with ``df`` if it passes the checks.

    Returns the check results and ``written``. The staging table is loaded by
    Spark in parallel; the swap is one DELETE and one INSERT ... SELECT in a
    single transaction, so the target is never left empty.
    """
    checks = publish_checks(df, key, text_cols, int_cols)
    ok = checks["conflicting_ids"] == 0 and checks["over_limit"] == 0 and checks["out_of_range"] == 0
    if ok:
        staging = staging or f"{table}_staging"
        df.write.option("truncate", "true").jdbc(url, staging, mode="overwrite", properties=properties)
        cols = ", ".join(df.columns)
        _execute(
            df.sparkSession,
            url,
            properties,
            [f"DELETE FROM {table}", f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}"],
        )
    return {**checks, "written": ok}
