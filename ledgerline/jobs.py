"""Named jobs over a data folder.

Each function takes a SparkSession and the folder holding the input tables
(one ``<table>.parquet`` dataset per table) and returns the job's result as a
DataFrame. Jobs with side effects (stage tables, ledgers, checkpoints) keep
them under the session's checkpoint folder, see ``ledgerline.storage``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import bursts as BU
from ledgerline.operators import counts as C
from ledgerline.operators import decode as D
from ledgerline.operators import delivery as DEL
from ledgerline.operators import enrich as E
from ledgerline.operators import envelopes as ENV
from ledgerline.operators import quality as Q
from ledgerline.operators import predict as PRED
from ledgerline.operators import rekey as REKEY
from ledgerline.operators import reports as R
from ledgerline.operators import similarity as SIM
from ledgerline.operators import sketches as SK
from ledgerline.operators.recovery import recovered_records
from ledgerline.plans import batch as BATCH
from ledgerline.plans import runs as RUNS
from ledgerline.schema import POSITION_COLS, RECORD_COLS
from ledgerline.sources import landing as LAND
from ledgerline.sources import record_files as RF
from ledgerline.sources import tables as T
from ledgerline.sources import topic as TOPIC
from ledgerline.storage import append_new, new_job_folder, replace_table, store_folder
from ledgerline.streaming import ingest as STREAM
from ledgerline.streaming import replay as REPLAY
from ledgerline.streaming import seen_filter as SEEN
from ledgerline.streaming import windows as WIN


def _envelopes(spark: SparkSession, base: str) -> DataFrame:
    return T.read_table(spark, base, T.ENVELOPES)


def _messages(spark: SparkSession, base: str, keep=("timestamp",)) -> DataFrame:
    return D.decode_messages(_envelopes(spark, base), keep=keep)


def _valid(spark: SparkSession, base: str, keep=("timestamp",)) -> DataFrame:
    return D.valid_records(_messages(spark, base, keep))


def _counts(spark: SparkSession, base: str) -> DataFrame:
    return C.occurrence_counts(_valid(spark, base, keep=()))


def _unique(spark: SparkSession, base: str) -> DataFrame:
    return C.unique_records(_counts(spark, base))


def _ledger(spark: SparkSession, base: str) -> DataFrame:
    return C.ledger_from_counts(_counts(spark, base))


def _store(spark: SparkSession, base: str, table: str, rows: DataFrame) -> DataFrame:
    """Replace a table of the data folder's store; returns what it now holds."""
    return replace_table(rows, f"{store_folder(spark, base)}/{table}")


# -- decoding ---------------------------------------------------------------


def decode_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Every message decoded into a record or a reject reason."""
    return _messages(spark, base, keep=()).select(*POSITION_COLS, *RECORD_COLS, "reason")


def _land_messages(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Append the messages not landed yet to stage1 and rejects, from one pass over the topic; returns both tables."""
    decoded = D.decode_messages(_envelopes(spark, base), keep=("timestamp", "value"))
    decoded = replace_table(
        decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))), f"{store_folder(spark, base)}/decoded"
    )
    raw = D.valid_records(decoded).select(*POSITION_COLS, F.lit(0).alias("item"), *RECORD_COLS, F.lit(False).alias("recovered"))
    rejects = decoded.filter("reason is not null").select(*POSITION_COLS, "timestamp", "reason", "value")
    return _append(spark, base, "stage1", raw, "item"), _append(spark, base, "rejects", rejects)


def _append(spark: SparkSession, base: str, table: str, rows: DataFrame, *more_keys: str) -> DataFrame:
    return append_new(rows, f"{store_folder(spark, base)}/{table}", [*POSITION_COLS, *more_keys])


def land_raw_records(spark: SparkSession, base: str) -> DataFrame:
    """Append each valid message's record to stage1 and the others to rejects;
    messages landed before are not landed again."""
    return _land_messages(spark, base)[0].filter("not recovered").select(*RECORD_COLS)


def reject_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Set rejected messages aside in the table rejects, with reason and original bytes."""
    return _append(spark, base, "rejects", D.rejected_messages(_envelopes(spark, base)))


def replay_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Recover records from rejected messages that only use other key cases or an array.

    They are added to stage1, from which stage2 and duplicates are brought up to
    date; the table quarantine keeps the messages that gave none. Replaying
    again changes no table.
    """
    raw, rejects = _land_messages(spark, base)
    recovered = _append(spark, base, "recovered", recovered_records(rejects), "item")
    raw = _append(spark, base, "stage1", recovered.withColumn("recovered", F.lit(True)), "item")
    _store(spark, base, "stage2", C.unique_records(C.occurrence_counts(raw)))
    _store(spark, base, "duplicates", C.accumulate_ledger(raw, T.read_table(spark, base, T.LEDGER_HISTORY)))
    _store(spark, base, "quarantine", rejects.join(recovered, list(POSITION_COLS), "left_anti"))
    return recovered.select(*POSITION_COLS, "item", *RECORD_COLS)


def reject_reason_by_producer_time(spark: SparkSession, base: str) -> DataFrame:
    """Rejected messages per hour of producer time and reason."""
    return BU.rejects_by_hour(D.rejected_messages(_envelopes(spark, base)))


def reject_audit_sample(spark: SparkSession, base: str) -> DataFrame:
    """The first five rejected messages of each reason, for inspection."""
    return D.reject_audit_sample(D.rejected_messages(_envelopes(spark, base)))


# -- counting and ledgers ---------------------------------------------------


def record_occurrence_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count the valid messages of each distinct record and store the counts."""
    return _store(spark, base, "occurrence_counts", _counts(spark, base))


def stage_unique_records(spark: SparkSession, base: str) -> DataFrame:
    """Store one row per distinct valid record in stage2, and the ids that several of them share."""
    unique = _store(spark, base, "stage2", _unique(spark, base))
    _store(spark, base, "key_conflicts", Q.primary_key_conflicts(unique))
    return unique


def duplicate_ledger_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Replace the duplicates table by the snapshot's surplus copies."""
    return _store(spark, base, "duplicates", _ledger(spark, base))


def surplus_copies(spark: SparkSession, base: str) -> DataFrame:
    """Each record once per copy beyond the first."""
    return C.surplus_copies(_counts(spark, base))


def duplicate_ledger_accumulate(spark: SparkSession, base: str) -> DataFrame:
    """Replace the duplicates table by the stored ledger plus the snapshot's surplus."""
    prior = T.read_table(spark, base, T.LEDGER_HISTORY)
    return _store(spark, base, "duplicates", C.accumulate_ledger(_valid(spark, base, keep=()), prior))


def duplicate_ledger_recount(spark: SparkSession, base: str) -> DataFrame:
    """Replace the duplicates table by the ledger updated by the original job's formula."""
    prior = T.read_table(spark, base, T.LEDGER_HISTORY)
    return _store(spark, base, "duplicates", C.recount_ledger(_valid(spark, base, keep=()), prior))


def ledger_change_set(spark: SparkSession, base: str) -> DataFrame:
    """Bring the duplicates table up to the merged ledger; returns the changes that took."""
    prior = T.read_table(spark, base, T.LEDGER_HISTORY)
    merged = duplicate_ledger_accumulate(spark, base)
    return _store(spark, base, "ledger_changes", C.ledger_change_set(prior, merged))


# -- enrichment -------------------------------------------------------------


def enrich_stage3(spark: SparkSession, base: str) -> DataFrame:
    """Store the distinct records with their decision code's flag in stage3."""
    codes = T.read_table(spark, base, T.DECISION_CODES)
    return _store(spark, base, "stage3", E.enrich_by_decision(_unique(spark, base), codes))


def good_decision_report(spark: SparkSession, base: str) -> DataFrame:
    """Good and bad decisions per city and decision code, with subtotals."""
    return E.good_decision_report(enrich_stage3(spark, base))


def fill_decision_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Fill the lookup table decision with the majority of the reviewed verdicts."""
    return _store(spark, base, "decision", E.decision_lookup(T.read_table(spark, base, T.RECORD_VERDICTS)))


def enrich_by_record_id(spark: SparkSession, base: str) -> DataFrame:
    """Store the distinct records with the reviewed verdict of their id."""
    verdicts = T.read_table(spark, base, T.RECORD_VERDICTS)
    return _store(spark, base, "stage3_by_id", E.enrich_by_id(_unique(spark, base), verdicts))


# -- quality ----------------------------------------------------------------


def primary_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Ids held by more than one distinct record."""
    return Q.primary_key_conflicts(_unique(spark, base))


def key_conflict_fields(spark: SparkSession, base: str) -> DataFrame:
    """Fields that disagree among an id's distinct records."""
    return Q.key_conflict_fields(_unique(spark, base))


def field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing, empty, long and non-ASCII values per record field."""
    return Q.field_profile(_messages(spark, base, keep=()))


def uid_zero_padding_collisions(spark: SparkSession, base: str) -> DataFrame:
    """All-digit ids that differ only in leading zeros."""
    return Q.zero_padding_collisions(_valid(spark, base, keep=()))


def stage_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Balance of raw, unique and ledger outputs against the message count."""
    messages = _messages(spark, base, keep=())
    counts = C.occurrence_counts(D.valid_records(messages))
    return Q.stage_reconciliation(messages, counts)


# -- envelopes ----------------------------------------------------------------


def relanded_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Positions stored more than once, and whether the copies agree."""
    return ENV.relanded_envelopes(_envelopes(spark, base))


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of missing offsets inside each partition."""
    return ENV.offset_gaps(_envelopes(spark, base))


def redelivery_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Messages repeating their predecessor's bytes."""
    return ENV.redelivery_pairs(_envelopes(spark, base))


def late_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages more than an hour behind earlier offsets of their partition."""
    return ENV.late_messages(_envelopes(spark, base))


def partition_summary(spark: SparkSession, base: str) -> DataFrame:
    """Volume, offsets, times and valid share per partition."""
    env = _envelopes(spark, base)
    return ENV.partition_summary(env, D.decode_messages(env))


def payload_byte_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Payloads repeated byte for byte across messages."""
    return ENV.payload_byte_duplicates(_envelopes(spark, base))


def approx_payload_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate payload size quantiles per partition."""
    return ENV.payload_size_quantiles(_envelopes(spark, base))


def payload_key_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Top-level JSON keys producers send, with value kinds."""
    return D.payload_key_inventory(_envelopes(spark, base))


# -- reports ----------------------------------------------------------------


def repeat_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Each record's messages in bursts: quick resends together, later repeats apart."""
    return BU.repeat_bursts(_valid(spark, base))


def first_last_seen(spark: SparkSession, base: str) -> DataFrame:
    """First and last producer time and message count per record."""
    return R.first_last_seen(_valid(spark, base))


def uid_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Versions of ids held by several records, in order of appearance."""
    return R.uid_version_history(R.first_last_seen(_valid(spark, base)))


def top_duplicated_records(spark: SparkSession, base: str) -> DataFrame:
    """Records with the most surplus copies, ties included."""
    return R.top_duplicated_records(_ledger(spark, base))


def dup_count_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Number of ledger records per dup_count."""
    return R.dup_count_histogram(_ledger(spark, base))


def city_duplicate_rates(spark: SparkSession, base: str) -> DataFrame:
    """Surplus share of messages per city."""
    return R.city_duplicate_rates(_counts(spark, base))


def duplicate_rate_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily messages, distinct records, surplus and new records."""
    return R.duplicate_rate_by_day(_valid(spark, base))


def hot_uid_report(spark: SparkSession, base: str) -> DataFrame:
    """Ids holding at least a hundredth of valid messages."""
    return R.hot_uid_report(_counts(spark, base))


def decision_match_report(spark: SparkSession, base: str) -> DataFrame:
    """Decision codes of distinct records and whether the lookup knows them."""
    codes = T.read_table(spark, base, T.DECISION_CODES)
    return R.decision_match_report(_unique(spark, base), codes)


def verdict_decision_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Records whose reviewed verdict names another decision code."""
    verdicts = T.read_table(spark, base, T.RECORD_VERDICTS)
    return R.verdict_decision_mismatch(_unique(spark, base), verdicts)


# -- estimates and similarity -------------------------------------------------


def approx_distinct_records_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct records per day, from fixed-size sketches."""
    return SK.approx_distinct_records_by_day(_valid(spark, base))


def approx_distinct_uids_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct ids per city, from fixed-size sketches."""
    return SK.approx_distinct_ids_by_city(_valid(spark, base, keep=()))


def approx_heavy_hitter_records(spark: SparkSession, base: str) -> DataFrame:
    """Records holding at least a thousandth of valid messages, estimated
    with bounded-memory summaries."""
    return SK.heavy_hitters(_valid(spark, base, keep=()))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records that become equal after normalizing case, spacing and
    Unicode form."""
    return SIM.near_duplicate_groups(_counts(spark, base))


def address_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Ids linked directly or transitively by a shared address and postcode."""
    return SIM.address_clusters(_unique(spark, base))


def similar_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Differently written addresses that are probably one place."""
    return SIM.similar_addresses(_unique(spark, base))


def complete_postcodes(spark: SparkSession, base: str) -> DataFrame:
    """Proposed postcodes for records that lack one, from others at the same address."""
    return SIM.complete_postcodes(_unique(spark, base))


def predict_good_decision(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each distinct record's decision is good, learned from
    reviewed verdicts; records whose id ends in 7 are kept out of training."""
    verdicts = T.read_table(spark, base, T.RECORD_VERDICTS)
    # Fitting reads the distinct records many times.
    records = _store(spark, base, "scored_records", _unique(spark, base))
    held_out = F.col("id").endswith("7")
    return PRED.train_and_score(records, verdicts, held_out, f"{store_folder(spark, base)}/decision-model")


def score_new_records(spark: SparkSession, base: str) -> DataFrame:
    """Score the records that the second half of the runs brought in, with a
    model learned from those of the first half.

    The model is trained once and stored; later sessions score with it.
    """
    first_seen = RUNS.unique_by_run(_ingest_all_runs(spark, base))
    runs = sorted(r.run_id for r in _run_offsets(spark, base).select("run_id").distinct().collect())
    last = runs[: (len(runs) + 1) // 2][-1] if runs else 0
    seen = first_seen.filter(F.col("first_run") <= last)
    training = PRED.labelled(seen, T.read_table(spark, base, T.RECORD_VERDICTS))
    model = PRED.stored_model(training, f"{store_folder(spark, base)}/decision-model-of-runs-to-{last}")
    return PRED.score(model, first_seen.filter(F.col("first_run") > last), "first_run")


def land_envelopes_to_files(spark: SparkSession, base: str) -> DataFrame:
    """Every message landed undecoded in a folder partitioned by partition and
    day, read back; messages landed before are not landed again."""
    folder = f"{store_folder(spark, base)}/envelopes"
    LAND.land_envelopes(spark, _envelopes(spark, base), folder)
    return LAND.read_landed(spark, folder)


def rekey_topic_by_id(spark: SparkSession, base: str) -> DataFrame:
    """The valid messages moved to a topic keyed by record id, landed in the table purchases_by_id.

    The table is replaced whole, so a restart doubles no message;
    ``ledgerline.sources.topic.write_topic`` sends it to a broker.
    """
    partitions = _envelopes(spark, base).select("partition").distinct().count()
    messages = _valid(spark, base, keep=("timestamp", "value"))
    return _store(spark, base, "purchases_by_id", REKEY.keyed_by_id(messages, max(1, partitions)))


# -- record files -------------------------------------------------------------


def _files(spark: SparkSession, base: str) -> DataFrame:
    return T.read_table(spark, base, T.RECORD_FILES)


def record_file_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Store the valid records of the record files, one row per kept element, and the names of files that could not be read."""
    files = _files(spark, base)
    _store(spark, base, "unreadable_files", RF.file_elements(files).filter("status = 'unreadable'").select("file_name"))
    return _store(spark, base, "file_records", RF.kept_elements(files))


def record_file_validation(spark: SparkSession, base: str) -> DataFrame:
    """Per file: readable or not, elements and valid records."""
    return RF.validate_files(_files(spark, base))


def record_file_publish(spark: SparkSession, base: str) -> DataFrame:
    """Keyless JSON messages for every object element of the files, sent to the topic if the session's settings name its brokers."""
    messages = RF.publish_messages(_files(spark, base))
    TOPIC.send_if_configured(messages)
    return messages


def file_topic_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per record: copies in files and messages on the topic."""
    files = RF.kept_elements(_files(spark, base)).select(
        *RECORD_COLS, F.lit(1).alias("_f"), F.lit(0).alias("_t")
    )
    topic = _valid(spark, base, keep=()).select(*RECORD_COLS, F.lit(0).alias("_f"), F.lit(1).alias("_t"))
    return (
        files.unionByName(topic)
        .groupBy(*RECORD_COLS)
        .agg(F.sum("_f").cast("long").alias("file_copies"), F.sum("_t").cast("long").alias("topic_messages"))
    )


def record_file_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Per record file, how many of its records reached the topic after it was written, and when."""
    files = _files(spark, base)
    return DEL.file_delivery(files, RF.kept_elements(files), _valid(spark, base))


# -- runs -------------------------------------------------------------------


def _run_offsets(spark: SparkSession, base: str) -> DataFrame:
    return T.read_table(spark, base, T.RUN_OFFSETS)


def _ingest_all_runs(spark: SparkSession, base: str) -> RUNS.RunStore:
    """The data folder's lasting run-by-run store, brought up to the last scheduled run."""
    return RUNS.ingest_runs(spark, _envelopes(spark, base), _run_offsets(spark, base), f"{store_folder(spark, base)}/runs")


def topic_offset_range_scan(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Envelopes read by one run (by default the busiest run)."""
    runs = _run_offsets(spark, base)
    if run_id is None:
        busiest = (
            runs.groupBy("run_id")
            .agg(F.sum(F.col("end_offset") - F.col("start_offset")).alias("_n"))
            .orderBy(F.col("_n").desc(), "run_id")
            .first()
        )
        run_id = busiest["run_id"] if busiest else 0
    return TOPIC.offset_range_scan(_envelopes(spark, base), runs, run_id)


def incremental_ingest_runs(spark: SparkSession, base: str) -> DataFrame:
    """Run-by-run ingest statistics."""
    return RUNS.run_statistics(_ingest_all_runs(spark, base))


def cross_run_repeat_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Per run: repeats within the run and repeats of earlier runs."""
    return RUNS.cross_run_breakdown(_ingest_all_runs(spark, base))


def occurrence_counts_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Versioned occurrence counts, per run and touched record."""
    return RUNS.counts_by_run(_ingest_all_runs(spark, base))


def ledger_by_run(spark: SparkSession, base: str) -> DataFrame:
    """The duplicates table after every run, each row with the runs that kept it."""
    return RUNS.ledger_by_run(_ingest_all_runs(spark, base))


def merge_unique_by_run(spark: SparkSession, base: str) -> DataFrame:
    """The unique table built run by run, with the inserting run."""
    return RUNS.unique_by_run(_ingest_all_runs(spark, base))


def upsert_latest_by_uid(spark: SparkSession, base: str) -> DataFrame:
    """Each id's latest record, merged run by run into the table latest_by_uid."""
    return _store(spark, base, "latest_by_uid", RUNS.latest_by_uid(_ingest_all_runs(spark, base)))


def reject_summary_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Rejected messages per run and reason."""
    return RUNS.rejects_by_run(_ingest_all_runs(spark, base))


def retract_run(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Take one run (by default the one with the most valid messages) back out of
    the run-by-run tables, and store what that changed for each of its records.
    The next run-by-run job reads it again."""
    return _store(spark, base, "retracted", RUNS.retract_run(_ingest_all_runs(spark, base), run_id))


def run_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Delay and late arrivals per run."""
    return RUNS.run_freshness(_envelopes(spark, base), _run_offsets(spark, base))


def resume_after_failed_run(spark: SparkSession, base: str) -> DataFrame:
    """Rehearse a batch run over every offset the scheduled runs cover that
    stops after writing stage1 and stage2, repair it by running again on the
    same store, and verify every table against the landed snapshot."""
    store = new_job_folder(spark, "resume")
    snapshot = TOPIC.in_offset_ranges(_envelopes(spark, base), _run_offsets(spark, base)).drop("run_id")
    ledger = T.read_table(spark, base, T.LEDGER_HISTORY)
    codes = T.read_table(spark, base, T.DECISION_CODES)
    try:
        BATCH.ingest_snapshot(spark, snapshot, ledger, codes, store, stop_after="stage2")
    except BATCH.RunStopped:
        pass
    BATCH.ingest_snapshot(spark, snapshot, ledger, codes, store)
    return BATCH.verify_tables(spark, store, ledger, codes)


def ingest_topic_batch(spark: SparkSession, base: str) -> DataFrame:
    """The whole batch job over one snapshot; returns table sizes. A later snapshot adds to the same tables.

    The snapshot comes from the topic that the session's settings name, or else from the landed topic.
    """
    store = f"{store_folder(spark, base)}/batch"
    return BATCH.ingest_snapshot(
        spark,
        TOPIC.configured_topic(spark) or _envelopes(spark, base),
        T.read_table(spark, base, T.LEDGER_HISTORY),
        T.read_table(spark, base, T.DECISION_CODES),
        store,
    )


# -- streaming --------------------------------------------------------------

# Micro-batches that a replay is cut into, about.
REPLAY_BATCHES = 8


def _replay(spark: SparkSession, base: str) -> tuple[str, int]:
    """The data folder's lasting streams folder, its replay brought up to date, and the files for each micro-batch."""
    folder = f"{store_folder(spark, base)}/streams"
    REPLAY.write_replay(_envelopes(spark, base), _run_offsets(spark, base), f"{folder}/replay")
    return folder, max(1, -(-REPLAY.replay_files(spark, f"{folder}/replay") // REPLAY_BATCHES))


def _stream_once(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Bring one of the streaming tables up to date; a later session goes on after it."""
    folder, per_trigger = _replay(spark, base)
    return STREAM.run_stream(REPLAY.read_replay(spark, f"{folder}/replay", per_trigger), table, folder)


def streaming_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The duplicate ledger kept up to date from the topic read as a stream."""
    return STREAM.published_ledger(_stream_once(spark, base, "counts"))


def streaming_land_raw(spark: SparkSession, base: str) -> DataFrame:
    """Valid records landed from the stream, once per message."""
    return STREAM.raw_table(_stream_once(spark, base, "landed"))


def streaming_latest_by_uid(spark: SparkSession, base: str) -> DataFrame:
    """Each id's latest record kept up to date from the stream."""
    return STREAM.latest_by_id(_stream_once(spark, base, "latest"))


def forward_unique_to_topic(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct record forwarded once to a clean topic, from the stream."""
    return _stream_once(spark, base, "forwarded").select(*RECORD_COLS, "value")


def streaming_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid messages and distinct records per hour of producer time, from a
    stream whose micro-batches are whole scheduled runs; late messages dropped
    by the watermark of their run."""
    folder, per_trigger = _replay(spark, base)
    stream = REPLAY.read_replay(spark, f"{folder}/replay", per_trigger, only_runs=True)
    store = WIN.run_window_counts(stream, f"{folder}/windows", f"{folder}/windows-checkpoint")
    return WIN.final_counts(store)


def probabilistic_seen_filter(spark: SparkSession, base: str) -> DataFrame:
    """First copies of records forwarded from the stream, repeats dropped by a
    Bloom filter with room for a record per message: position and record of
    each kept message."""
    folder, per_trigger = _replay(spark, base)
    expected = _envelopes(spark, base).count()
    # A filter keeps the size it was made with, so a topic that outgrows it starts a new one.
    seen = f"{folder}/seen-{max(expected, 1).bit_length()}"
    store = SEEN.SeenStore(spark, seen, 1 << max(expected, 1).bit_length())
    SEEN.run_seen_filter(REPLAY.read_replay(spark, f"{folder}/replay", per_trigger), store, f"{seen}-checkpoint")
    return store.kept().select(*POSITION_COLS, *RECORD_COLS)
