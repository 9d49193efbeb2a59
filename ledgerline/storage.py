"""Where jobs keep their tables, versions and streaming checkpoints.

Everything a job stores lives under one job folder. Its default parent is the
folder the cluster names in ``spark.checkpoint.dir`` (shared storage that all
executors and the driver can reach); callers may pass any other shared path.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; one in the warehouse if none is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the session's shared checkpoint
    folder when the context has none yet; returns the folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")
    return sc.getCheckpointDir()


def new_job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job instance under the checkpoint root."""
    return f"{checkpoint_root(spark)}/ledgerline/{name}-{uuid.uuid4().hex[:12]}"


def store_folder(spark: SparkSession, source: str) -> str:
    """The lasting store of the tables derived from the data folder ``source``.

    ``spark.ledgerline.store`` names the parent of all stores; by default they
    lie under ``spark.checkpoint.dir``. A later session with the same settings
    finds the same store.
    """
    root = spark.conf.get("spark.ledgerline.store", None) or spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/ledgerline/store-{name}"


def current_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table kept in ``folder`` by ``replace_table`` or ``append_new``, if there is one."""
    marker = read_marker(spark, f"{folder}/current")
    return spark.read.parquet(*[f"{folder}/{part}" for part in marker["parts"]]) if marker else None


def _write_part(df: DataFrame, folder: str, kept: list[str]) -> DataFrame:
    part = f"part-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{folder}/{part}")
    write_marker(df.sparkSession, f"{folder}/current", {"parts": [*kept, part]})
    return df.sparkSession.read.schema(df.schema).parquet(*[f"{folder}/{p}" for p in (*kept, part)])


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the whole table in ``folder`` and read it back.

    Readers see the old table until the new one is complete, and a plan that
    still reads the old one keeps working.
    """
    return _write_part(df, folder, [])


def append_new(df: DataFrame, folder: str, keys: list[str]) -> DataFrame:
    """Add the rows of ``df`` whose ``keys`` the table in ``folder`` does not hold yet; returns the table.

    Appending the same rows again changes nothing, also after a stop half-way.
    ``keys`` must never be NULL, and tell the rows of ``df`` apart.
    """
    spark = df.sparkSession
    held, marker = current_table(spark, folder), read_marker(spark, f"{folder}/current")
    if held is None:
        return _write_part(df, folder, [])
    fresh = df.join(held.select(*keys), keys, "left_anti").select(*df.columns)
    return held if fresh.isEmpty() else _write_part(fresh, folder, marker["parts"])


def read_or_empty(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """The Parquet dataset at ``path``, or no rows where nothing was written yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, using the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``.

    Used only for paths a job owns and never reads in the same plan: a job
    writes version k from version k - 1, never over its own input.
    """
    df.write.mode("overwrite").parquet(path)


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON marker file through the Hadoop file system, without
    a Spark job. A marker cut short by a failure does not parse and counts as
    absent (see ``read_marker``), so writing it last commits a step."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(target, True)
    try:
        out.write(bytearray(json.dumps(payload).encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """A marker written by ``write_marker``; None when absent or incomplete."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return None
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(target), "UTF-8"))
    try:
        text = "".join(iter(reader.readLine, None))
    finally:
        reader.close()
    try:
        return json.loads(text)
    except ValueError:
        return None


def list_names(spark: SparkSession, folder: str) -> list:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(p)]
