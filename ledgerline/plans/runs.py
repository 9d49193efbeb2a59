"""Run-by-run ingest: each scheduled run reads only its offset ranges.

Any number of runs is caught up with in one pass, which writes what its runs
change, not whole tables. One store folder holds::

    passes/landed/pass=p   decoded messages: positions, time, record fields,
                           reason, value of rejects, run; the raw table is the
                           valid rows and the quarantine the rejected ones
    passes/changes/pass=p  the records each run read, each with its messages in
                           the run, before it and in total
    passes/stats/pass=p    statistics of each run
    base/*/run_id=k        totals and latest records after run k, written now and
                           then so that readers need few changes
    _state/0, _state/1     finished passes and the runs they hold, written last, in turn
    _marks/unread          runs taken back: what they wrote is ignored until they are read again
    _marks/stale           bases that hold counts of such a run

Folders and files grow with the passes, not with the runs. (Stores of earlier
versions have a folder for each run in landed, changes, latest and _commits;
they are read as the first pass.)

A table after run k is the newest base up to k with the changes since, or for
latest records with the messages landed since. A pass
reads what came before it and writes only its own folders. Until it is finished
nobody reads them, and the next pass replaces them. A restart goes on with the
runs not committed.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.counts import ledger_from_counts
from ledgerline.operators.decode import DECODED_MESSAGES_SQL, decode_columns, lone_and_repeated
from ledgerline.schema import POSITION_COLS, RECORD_COLS
from ledgerline.sources.topic import in_offset_ranges, within_offsets
from ledgerline.storage import list_names, path_exists, read_marker, read_or_empty, write_marker

_STR = T.StringType()
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("topic", _STR),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        *[T.StructField(c, _STR) for c in RECORD_COLS],
        T.StructField("reason", _STR),
        T.StructField("value", T.BinaryType()),
        T.StructField("run_id", T.LongType()),
    ]
)
_RECORD = ", ".join(f"{c} string" for c in RECORD_COLS)
CHANGES_SCHEMA = f"{_RECORD}, previous bigint, run_messages bigint, total bigint, run_id bigint"
LATEST_SCHEMA = f"{_RECORD}, timestamp timestamp, partition int, offset bigint, run_id bigint"
STATS_SCHEMA = (
    "messages bigint, valid bigint, new_records bigint, surplus bigint, ledger_rows bigint, within_run bigint, "
    "across_runs bigint, touched bigint, run_id bigint"
)


#: Where earlier versions kept a table, with a folder for each run.
_BY_RUN = {"landed": "landed", "changes": "changes", "latest": "latest", "stats": "_commits"}
#: What a store without finished passes holds.
_NOTHING = {"version": 0, "runs": [], "landed": {"pass": 0, "replaced": []}, "merged": {"pass": 0, "replaced": []}}


def spans(runs: Iterable[int]) -> list[list[int]]:
    """Run numbers as first and last of each stretch without gaps."""
    found: list[list[int]] = []
    for run in sorted(set(runs)):
        if found and found[-1][1] == run - 1:
            found[-1][1] = run
        else:
            found.append([run, run])
    return found


def in_spans(stretches: list[list[int | None]]) -> F.Column:
    """Whether run_id lies in one of the stretches; one without an end goes on for ever."""
    tests = [(F.col("run_id") >= low) & (F.lit(True) if high is None else F.col("run_id") <= high) for low, high in stretches]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def _within(inner: list, outer: list) -> bool:
    return all(any(a <= low and (b is None or high is not None and high <= b) for a, b in outer) for low, high in inner)


class RunStore:
    """Tables and committed runs of one run-by-run ingest store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Runs whose rows are ignored.
        self.unread = self.marked("unread")
        states = [read_marker(spark, self.path(f"_state/{turn}")) for turn in (0, 1)]
        #: Finished passes, and which runs later passes replaced.
        self.state = max(filter(None, states), key=lambda s: s["version"], default=copy.deepcopy(_NOTHING))

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, schema: str | T.StructType, with_unread: bool = False) -> DataFrame:
        """All runs of a table, with run_id."""
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        part = self.state["landed" if table == "landed" else "merged"]
        with_pass = T.StructType([*schema.fields, T.StructField("pass", T.IntegerType())])
        rows = read_or_empty(self.spark, with_pass, self.path(f"passes/{table}")).filter(F.col("pass") <= part["pass"])
        if path_exists(self.spark, self.path(_BY_RUN[table])):
            rows = rows.unionByName(read_or_empty(self.spark, schema, self.path(_BY_RUN[table])).withColumn("pass", F.lit(0)))
        for later, stretches in part["replaced"]:
            rows = rows.filter((F.col("pass") >= later) | ~in_spans(stretches))
        return (rows if with_unread or not self.unread else rows.filter(~in_spans(spans(self.unread)))).drop("pass")

    def write(self, table: str, rows: DataFrame) -> None:
        """Write rows of the pass after the last one."""
        number = self.state["landed" if table == "landed" else "merged"]["pass"] + 1
        rows.write.mode("overwrite").parquet(f"{self.path('passes')}/{table}/pass={number}")

    def written(self, table: str, schema: str) -> DataFrame:
        """What ``write`` just wrote."""
        return self.spark.read.schema(schema).parquet(f"{self.path('passes')}/{table}/pass={self.state['merged']['pass'] + 1}")

    def take_over(self, kind: str, stretches: list[list[int | None]]) -> None:
        """Let the pass just written replace what earlier ones hold of its runs; others see it after ``commit``."""
        part = self.state[kind]
        part["pass"] += 1
        held = [r for r in part["replaced"] if not _within(r[1], stretches)]
        part["replaced"] = [*held, [part["pass"], stretches]]

    def commit(self, runs: Iterable[int]) -> None:
        """Finish a pass over ``runs``."""
        known = {r for low, high in self.state["runs"] for r in range(low, high + 1)}
        self.state["runs"] = spans(known.union(runs))
        self.state["version"] += 1
        write_marker(self.spark, self.path(f"_state/{self.state['version'] % 2}"), self.state)

    def _runs_of(self, table: str) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in list_names(self.spark, self.path(table)) if n.startswith("run_id="))

    def marked(self, kind: str) -> set[int]:
        """Runs that carry a mark."""
        folder = self.path(f"_marks/{kind}")
        return {int(n) for n in list_names(self.spark, folder) if n.isdigit() and (read_marker(self.spark, f"{folder}/{n}") or {"on": True})["on"]}

    def mark(self, kind: str, runs: Iterable[int], on: bool = True) -> None:
        """Set or clear a mark; one cut short counts as set."""
        for run in runs:
            write_marker(self.spark, f"{self.path('_marks')}/{kind}/{run}", {"on": on})

    def committed_runs(self) -> list[int]:
        """Runs of finished passes, in order; all others are processed again."""
        done = {r for low, high in self.state["runs"] for r in range(low, high + 1)}
        return sorted(done.union(self._runs_of("_commits")) - self.unread)

    def last_base(self, before: int | None = None) -> int | None:
        """The newest run before ``before`` with complete base tables."""
        stale = self.marked("stale")
        done = [r for r in self._runs_of("base/latest") if r not in stale and path_exists(self.spark, f"{self.path('base/latest')}/run_id={r}/_SUCCESS")]
        return max((r for r in done if before is None or r < before), default=None)

    def _since_base(self, table: str, schema: str, rows: DataFrame, before: int | None) -> DataFrame:
        """Rows that tell a table's state before run ``before``: of a base, and those of ``rows`` since."""
        base = self.last_base(before)
        rows = rows if before is None else rows.filter(F.col("run_id") < before)
        if base is None:
            return rows
        held = read_or_empty(self.spark, T.StructType.fromDDL(schema), self.path(f"base/{table}")).filter(F.col("run_id") == base)
        return rows.filter(F.col("run_id") > base).unionByName(held)

    def stored_totals(self, before: int | None = None) -> DataFrame:
        """Records read before run ``before`` with their totals, which may be on several rows; the largest counts."""
        return self._since_base("changes", CHANGES_SCHEMA, self.read("changes", CHANGES_SCHEMA), before).select(*RECORD_COLS, "total")

    def occurrence_counts(self, before: int | None = None) -> DataFrame:
        """Occurrence counts before run ``before``, by default after the last run."""
        return self.stored_totals(before).groupBy(*RECORD_COLS).agg(F.max("total").alias("occurrences"))

    def latest(self, before: int | None = None) -> DataFrame:
        """Each id's latest record before run ``before``, by default after the last run."""
        valid = self.read("landed", LANDED_SCHEMA).filter(F.col("reason").isNull())
        valid = valid.select(*T.StructType.fromDDL(LATEST_SCHEMA).fieldNames())
        return latest_records(self._since_base("latest", LATEST_SCHEMA, valid, before))

    def stats(self) -> DataFrame:
        return self.read("stats", STATS_SCHEMA)


def latest_records(rows: DataFrame) -> DataFrame:
    """Per id, the record of its latest message by (timestamp, partition, offset)."""
    order = ("timestamp", "partition", "offset")
    newest = rows.groupBy("id").agg(F.max(F.struct(*order, *RECORD_COLS[1:])).alias("_r"))
    return newest.select("id", *[F.col("_r")[c].alias(c) for c in (*RECORD_COLS[1:], *order)])


def same_record(left: DataFrame, right: DataFrame) -> F.Column:
    """Whether two records are equal in all fields, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in RECORD_COLS])


def land_runs(store: RunStore, envelopes: DataFrame, run_offsets: DataFrame, run_ids: list[int]) -> None:
    """Land the messages of all given runs together.

    Only offsets that one of these runs reads are scanned. A message that
    several runs read belongs to the first of them. Messages are shuffled only
    where their position may occur again.
    """
    wanted = run_offsets.filter(in_spans(spans(run_ids))).groupBy("partition")
    bounds = wanted.agg(F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset")).collect()
    tagged = in_offset_ranges(within_offsets(envelopes, bounds), run_offsets)
    rest = [c for c in tagged.columns if c not in POSITION_COLS]
    lone, repeated = lone_and_repeated(tagged)
    first = repeated.groupBy(*POSITION_COLS).agg(F.min_by(F.struct(*rest), "run_id").alias("_m")).select(*POSITION_COLS, "_m.*")
    messages = lone.unionByName(first).filter(in_spans(spans(run_ids)))
    decoded = decode_columns(messages, keep=("timestamp", "value", "run_id")).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    store.write("landed", decoded.select(*LANDED_SCHEMA.fieldNames()))
    store.take_over("landed", spans(run_ids))


def merge_runs(store: RunStore, run_ids: list[int]) -> None:
    """Add up landed runs, all from the first of them on, and commit them.

    Each record's counts are summed up over the runs, on top of what was
    stored before them. Of the stored records only those read again take part.
    """
    first = run_ids[0]
    landed = store.read("landed", LANDED_SCHEMA).filter(in_spans(spans(run_ids)))
    valid = landed.filter(F.col("reason").isNull())
    counted = valid.groupBy("run_id", *RECORD_COLS).agg(F.count(F.lit(1)).alias("run_messages"))
    if any(run < first for run in store.committed_runs()):
        stored = store.stored_totals(before=first)
        read = valid.select(*RECORD_COLS).distinct()
        stored = stored.join(read, same_record(stored, read), "left_semi").groupBy(*RECORD_COLS).agg(F.max("total").alias("run_messages"))
        counted = counted.unionByName(stored, allowMissingColumns=True)
    # Rows are sorted by a number first, which is faster than by texts.
    in_order = Window.partitionBy(F.xxhash64(*RECORD_COLS), *RECORD_COLS).orderBy(F.asc_nulls_first("run_id"))
    changes = (
        counted.withColumn("total", F.sum("run_messages").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .filter("run_id is not null")
        .select(*RECORD_COLS, (F.col("total") - F.col("run_messages")).alias("previous"), "run_messages", "total", "run_id")
    )
    before = store.stats().filter(F.col("run_id") < first).agg(F.coalesce(F.max_by("ledger_rows", "run_id"), F.lit(0))).first()[0]
    store.write("changes", changes)

    changes = store.written("changes", CHANGES_SCHEMA)
    is_new = F.col("previous") == 0
    by_record = changes.groupBy("run_id").agg(
        F.count_if(is_new).alias("new_records"),
        F.count_if((F.col("previous") < 2) & (F.col("total") > 1)).alias("ledger_rows"),
        F.sum(F.when(is_new, F.col("run_messages") - 1)).alias("within_run"),
        F.sum(F.when(~is_new, F.col("run_messages"))).alias("across_runs"),
        F.count(F.lit(1)).alias("touched"),
    )
    by_message = landed.groupBy("run_id").agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNull()).alias("valid"))
    runs = store.spark.createDataFrame([(r,) for r in run_ids], "run_id bigint")
    stats = runs.join(by_message, "run_id", "left").join(by_record, "run_id", "left").fillna(0)
    # One row for each run: the ledger has the rows added by all runs so far.
    so_far = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    stats = stats.withColumn("ledger_rows", F.sum("ledger_rows").over(so_far) + before).withColumn("surplus", F.col("valid") - F.col("new_records"))
    store.write("stats", stats.select(*T.StructType.fromDDL(STATS_SCHEMA).fieldNames()).coalesce(1))
    store.take_over("merged", [[first, None]])
    store.commit(run_ids)


def compact(store: RunStore) -> bool:
    """Write new base tables once the changes since the last ones have as many rows; returns whether it did.

    What is written for bases thus stays in proportion to what runs write.
    """
    base, done = store.last_base(), store.committed_runs()
    stats = store.stats()
    sizes = stats.agg(
        F.sum(F.when(F.col("run_id") <= (base or 0), F.col("new_records"))).alias("base"),
        F.sum(F.when(F.col("run_id") > (base or 0), F.col("touched"))).alias("since"),
    ).first() if base is not None else stats.agg(F.lit(0).alias("base"), F.sum("touched").alias("since")).first()
    if not done or not sizes.since or sizes.since <= (sizes.base or 0):
        return False
    counts = store.occurrence_counts().withColumn("total", F.col("occurrences"))
    nothing = F.lit(0).cast("bigint")
    counts.select(*RECORD_COLS, F.col("total").alias("previous"), nothing.alias("run_messages"), "total").write.mode("overwrite").parquet(
        f"{store.path('base/changes')}/run_id={done[-1]}"
    )
    store.latest().write.mode("overwrite").parquet(f"{store.path('base/latest')}/run_id={done[-1]}")
    store.mark("stale", store.marked("stale") & {done[-1]}, on=False)
    return True


def ingest_runs(
    spark: SparkSession,
    envelopes: DataFrame,
    run_offsets: DataFrame,
    store_root: str,
    until: int | None = None,
    repeat: bool = False,
) -> RunStore:
    """Process the runs that are not committed yet, in run_id order.

    ``until`` stops after that run (to schedule runs one at a time); with
    ``repeat`` committed runs are processed again, which leaves every table
    unchanged.
    """
    store = RunStore(spark, store_root)
    held = set(store.committed_runs())
    done = set() if repeat else held
    run_ids = sorted(r["run_id"] for r in run_offsets.select("run_id").distinct().collect())
    run_ids = [r for r in run_ids if until is None or r <= until]
    todo = [r for r in run_ids if r not in done]
    if todo:
        land_runs(store, envelopes, run_offsets, todo)
        again = store.unread & set(todo)
        store.unread -= again
        # Totals of later runs build on those of earlier ones.
        merge_from(store, todo[0], sorted({*todo, *store.committed_runs()} - store.unread))
        store.mark("unread", again, on=False)
        # After a single pass, base tables would be about as large as the changes.
        if held:
            compact(store)
    return store


def merge_from(store: RunStore, first: int, run_ids: list[int]) -> None:
    """Merge those of ``run_ids`` from run ``first`` on, and drop the bases that held them."""
    store.mark("stale", [r for r in store._runs_of("base/latest") if r >= first])
    later = [r for r in run_ids if r >= first]
    if later:
        merge_runs(store, later)


def retract_run(store: RunStore, run_id: int | None = None) -> DataFrame:
    """Take a run back out of all tables, as if its messages had never been read.

    By default that is the run with the most valid messages. It counts as unread
    then, and the next ingest reads it again. Returns each record it read: the
    messages removed, those remaining from other runs, and the record's
    dup_count in the ledger. Retracting a run again changes nothing.
    """
    if run_id is None:
        busiest = store.stats().orderBy(F.desc("valid"), "run_id").first()
        run_id = busiest.run_id if busiest else 0
    landed = store.read("landed", LANDED_SCHEMA, with_unread=True).filter((F.col("run_id") == run_id) & F.col("reason").isNull())
    removed = landed.groupBy(*RECORD_COLS).agg(F.count(F.lit(1)).alias("removed"))
    store.mark("unread", [run_id])
    store.unread.add(run_id)
    merge_from(store, run_id, store.committed_runs())
    counts = store.occurrence_counts()
    remaining = F.coalesce("occurrences", F.lit(0))
    return removed.join(counts, same_record(removed, counts), "left").select(
        *[removed[c] for c in RECORD_COLS], "removed", remaining.alias("remaining"), F.when(remaining > 1, remaining - 1).alias("dup_count")
    )


def run_statistics(store: RunStore) -> DataFrame:
    """Per run: messages, valid, new_records, surplus, ledger_rows."""
    return store.stats().select("run_id", "messages", "valid", "new_records", "surplus", "ledger_rows")


def cross_run_breakdown(store: RunStore) -> DataFrame:
    """Per run: surplus copies within the run and repeats of earlier runs."""
    return store.stats().select("run_id", "within_run", "across_runs")


def counts_by_run(store: RunStore) -> DataFrame:
    """Per run and touched record: run_messages and total so far."""
    return store.read("changes", CHANGES_SCHEMA).select("run_id", *RECORD_COLS, "run_messages", "total")


def unique_by_run(store: RunStore) -> DataFrame:
    """The unique table built by inserting each run's unseen records."""
    return store.read("changes", CHANGES_SCHEMA).filter("previous = 0").select(*RECORD_COLS, F.col("run_id").alias("first_run"))


def latest_by_uid(store: RunStore) -> DataFrame:
    """Each id's latest record after the last committed run."""
    return store.latest().select(*RECORD_COLS, F.col("timestamp").alias("updated_at"))


def rejects_by_run(store: RunStore) -> DataFrame:
    """Rejected messages per run and reason."""
    return (
        store.read("landed", LANDED_SCHEMA)
        .filter(F.col("reason").isNotNull())
        .groupBy("run_id", "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def raw_by_run(store: RunStore) -> DataFrame:
    """The raw table as appended run by run, with each row's run_id."""
    return store.read("landed", LANDED_SCHEMA).filter(F.col("reason").isNull()).select("run_id", *RECORD_COLS)


def quarantine_by_run(store: RunStore) -> DataFrame:
    """Rejected messages with reason and original bytes, with each row's run_id."""
    return store.read("landed", LANDED_SCHEMA).filter(F.col("reason").isNotNull()).select(
        "run_id", *POSITION_COLS, "timestamp", "reason", "value"
    )


def ledger_after_last_run(store: RunStore) -> DataFrame:
    """The duplicates table as the last committed run left it."""
    return ledger_from_counts(store.occurrence_counts())


def ledger_by_run(store: RunStore) -> DataFrame:
    """The duplicates table as it stood after every run, unchanged rows once.

    Each record has a row for each dup_count it had: its five fields,
    dup_count, and the first and last run after which the table had it;
    last_run is NULL if it still has. The table after run k is the rows with
    first_run <= k and last_run >= k or NULL.
    """
    runs = store.stats().select(F.lead("run_id").over(Window.orderBy("run_id")).alias("_next"), F.col("run_id").alias("last_run"))
    in_order = Window.partitionBy(*RECORD_COLS).orderBy("run_id")
    # Totals only grow: what follows a row of the ledger is in the ledger, too.
    kept = store.read("changes", CHANGES_SCHEMA).filter("total > 1").withColumn("_next", F.lead("run_id").over(in_order))
    return kept.join(runs.filter("_next is not null"), "_next", "left").select(
        *RECORD_COLS, (F.col("total") - 1).alias("dup_count"), F.col("run_id").alias("first_run"), "last_run"
    )


def run_freshness(envelopes: DataFrame, run_offsets: DataFrame) -> DataFrame:
    """Per run: messages read, the largest delay run_at - timestamp in
    microseconds, and messages produced before the previous run's run_at for
    their partition (messages an earlier run could have taken)."""
    prev = run_offsets.select(
        (F.col("run_id") + 1).alias("run_id"), "partition", F.col("run_at").alias("_prev_at")
    )
    tagged = in_offset_ranges(envelopes.select(*POSITION_COLS, "timestamp"), run_offsets).dropDuplicates(
        list(POSITION_COLS)
    )
    timing = run_offsets.select("run_id", "partition", "run_at").join(prev, on=["run_id", "partition"], how="left")
    tagged = tagged.join(timing, on=["run_id", "partition"])
    per_run = tagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max(F.unix_micros("run_at") - F.unix_micros("timestamp")).alias("max_delay_us"),
        F.count_if(F.col("timestamp") < F.col("_prev_at")).alias("late_arrivals"),
    )
    all_runs = run_offsets.select("run_id").distinct()
    return all_runs.join(per_run, on="run_id", how="left").select(
        F.col("run_id").cast("long"),
        F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages"),
        F.col("max_delay_us").cast("long"),
        F.coalesce(F.col("late_arrivals"), F.lit(0)).cast("long").alias("late_arrivals"),
    )


# Reference SQL (DuckDB dialect) used by the tests: the run-by-run results
# restated as one query over all runs; see decode.DECODED_MESSAGES_SQL.
_RUN_MESSAGES_CTE = DECODED_MESSAGES_SQL + """,
tagged AS (
  SELECT r.run_id, m.* FROM msg m JOIN run_offsets r
    ON m."partition" = r."partition" AND m."offset" >= r.start_offset AND m."offset" < r.end_offset
),
rv AS (SELECT * FROM tagged WHERE reason IS NULL),
per_run AS (
  SELECT run_id, id, address1, city, postcode, decision, count(*) AS c
  FROM rv GROUP BY run_id, id, address1, city, postcode, decision
),
hist AS (
  SELECT *, sum(c) OVER (PARTITION BY id, address1, city, postcode, decision ORDER BY run_id) AS total,
         coalesce(sum(c) OVER (PARTITION BY id, address1, city, postcode, decision ORDER BY run_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS previous
  FROM per_run
),
runs AS (SELECT DISTINCT run_id FROM run_offsets)
"""

LEDGER_BY_RUN_SQL = _RUN_MESSAGES_CTE + """,
seq AS (SELECT run_id, lead(run_id) OVER (ORDER BY run_id) AS next_run FROM runs),
versions AS (
  SELECT *, lead(run_id) OVER (PARTITION BY id, address1, city, postcode, decision ORDER BY run_id) AS changed_in FROM hist
)
SELECT id, address1, city, postcode, decision, CAST(total - 1 AS BIGINT) AS dup_count, v.run_id AS first_run, s.run_id AS last_run
FROM versions v LEFT JOIN seq s ON s.next_run = v.changed_in WHERE total > 1
"""

RETRACTED_RUN_SQL = _RUN_MESSAGES_CTE + """,
busiest AS (SELECT run_id FROM per_run GROUP BY run_id ORDER BY sum(c) DESC, run_id LIMIT 1),
others AS (
  SELECT *, CAST(sum(c) OVER (PARTITION BY id, address1, city, postcode, decision) - c AS BIGINT) AS remaining FROM per_run
)
SELECT id, address1, city, postcode, decision, c AS removed, remaining, CASE WHEN remaining > 1 THEN remaining - 1 END AS dup_count
FROM others WHERE run_id = (SELECT run_id FROM busiest)
"""

INCREMENTAL_INGEST_RUNS_SQL = _RUN_MESSAGES_CTE + """
SELECT runs.run_id,
       (SELECT count(*) FROM tagged t WHERE t.run_id = runs.run_id) AS messages,
       (SELECT count(*) FROM rv WHERE rv.run_id = runs.run_id) AS valid,
       (SELECT count(*) FROM hist h WHERE h.run_id = runs.run_id AND h.previous = 0) AS new_records,
       (SELECT count(*) FROM rv WHERE rv.run_id = runs.run_id)
         - (SELECT count(*) FROM hist h WHERE h.run_id = runs.run_id AND h.previous = 0) AS surplus,
       (SELECT count(*) FROM (SELECT id, address1, city, postcode, decision FROM rv WHERE rv.run_id <= runs.run_id
                              GROUP BY ALL HAVING count(*) >= 2)) AS ledger_rows
FROM runs
"""

CROSS_RUN_REPEAT_BREAKDOWN_SQL = _RUN_MESSAGES_CTE + """
SELECT runs.run_id,
       CAST(coalesce(sum(CASE WHEN h.previous = 0 THEN h.c - 1 END), 0) AS BIGINT) AS within_run,
       CAST(coalesce(sum(CASE WHEN h.previous > 0 THEN h.c END), 0) AS BIGINT) AS across_runs
FROM runs LEFT JOIN hist h ON h.run_id = runs.run_id GROUP BY runs.run_id
"""

OCCURRENCE_COUNTS_BY_RUN_SQL = _RUN_MESSAGES_CTE + """
SELECT run_id, id, address1, city, postcode, decision, c AS run_messages, CAST(total AS BIGINT) AS total FROM hist
"""

MERGE_UNIQUE_BY_RUN_SQL = _RUN_MESSAGES_CTE + """
SELECT id, address1, city, postcode, decision, min(run_id) AS first_run FROM per_run
GROUP BY id, address1, city, postcode, decision
"""

UPSERT_LATEST_BY_UID_SQL = _RUN_MESSAGES_CTE + """
SELECT id, r.address1, r.city, r.postcode, r.decision, r.ts AS updated_at
FROM (
  SELECT id, arg_max({'address1': address1, 'city': city, 'postcode': postcode, 'decision': decision,
                      'ts': "timestamp"}, (epoch_us("timestamp"), "partition", "offset")) AS r
  FROM rv GROUP BY id
)
"""

REJECT_SUMMARY_BY_RUN_SQL = _RUN_MESSAGES_CTE + """
SELECT run_id, reason, count(*) AS messages FROM tagged WHERE reason IS NOT NULL GROUP BY run_id, reason
"""

RUN_FRESHNESS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM purchase_envelopes),
r AS (
  SELECT r.*, p.run_at AS prev_at FROM run_offsets r
  LEFT JOIN run_offsets p ON p.run_id = r.run_id - 1 AND p."partition" = r."partition"
),
t AS (
  SELECT r.run_id, m."timestamp", r.run_at, r.prev_at FROM m JOIN r
    ON m."partition" = r."partition" AND m."offset" >= r.start_offset AND m."offset" < r.end_offset
)
SELECT runs.run_id, count(t.run_id) AS messages,
       max(epoch_us(t.run_at) - epoch_us(t."timestamp")) AS max_delay_us,
       count(*) FILTER (WHERE t."timestamp" < t.prev_at) AS late_arrivals
FROM (SELECT DISTINCT run_id FROM run_offsets) runs LEFT JOIN t ON t.run_id = runs.run_id
GROUP BY runs.run_id
"""

TOPIC_OFFSET_RANGE_SCAN_SQL = """
WITH busiest AS (
  SELECT run_id FROM run_offsets GROUP BY run_id ORDER BY sum(end_offset - start_offset) DESC, run_id LIMIT 1
),
m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM purchase_envelopes)
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp", m.timestampType
FROM m JOIN run_offsets r ON m."partition" = r."partition" AND m."offset" >= r.start_offset AND m."offset" < r.end_offset
WHERE r.run_id = (SELECT run_id FROM busiest)
"""
