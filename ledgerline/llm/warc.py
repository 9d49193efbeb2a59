"""Write pages as WARC archives, and read archives by following their records.

The archives are read in splits. Text that looks like the start of a record may
also lie inside a payload, so a task cannot trust what it finds: it notes for
each candidate where the next record would begin. Pointer jumping from the start
of each file then tells where the true records of each split begin, and only
records that are reached are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.tables import materialize, read_table
from ledgerline.operators.membership import with_maybe
from ledgerline.storage import new_job_folder

MAGIC = b"WARC/1."
#: What stands between two records, up to the minor version.
BETWEEN = b"\r\n\r\n" + MAGIC
_BLANK = b"\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_FIELDS = {"warc-type": "type", "warc-record-id": "record_id", "warc-target-uri": "uri", "warc-refers-to": "refers_to"}
_RECORD = "type string, record_id string, uri string, refers_to string, payload binary"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 digest in base 32, as WARC headers give it. Five hexadecimal digits make four of base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` to uncompressed archives in ``folder``.

    ``pages`` has page_id, url and html; other columns are ignored. Of pages
    with equal payloads of ``least_bytes`` or more, the one with the largest
    page_id is a response and the others are revisits of it, without payload;
    all others are responses. A null html is empty, a null url is left out.
    Repeated rows are written each time. An empty table gives no records.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    read = pages.select(F.col("page_id").cast("string").alias("page"), "page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"))
    read = read.withColumn("digest", sha1_base32(F.col("payload")))
    kept = read.filter(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max("page_id").cast("string").alias("kept"), F.count("*").alias("n"))
    kept = materialize(kept.filter("n > 1").drop("n"), "repeated-payloads")
    # Most payloads occur once and stay where they are.
    read = with_maybe(read, "digest", kept)
    repeated = read.filter("maybe").join(kept.hint("merge"), "digest", "left")
    known = read.filter("not maybe").unionByName(repeated, allowMissingColumns=True)
    revisit = F.coalesce(F.col("page") != F.col("kept"), F.lit(False))
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("payload").cast("string")))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), value)

    header = F.concat_ws(
        "", F.lit("WARC/1.1"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("page", F.lit("")), F.lit(">"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("kept"), F.lit(">")))),
        F.when(revisit, field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
    )
    # The text writer puts the separator after each row, which is just how records end.
    known.select(F.concat(header, F.lit("\r\n\r\n"), block)).write.option("lineSep", "\r\n\r\n").text(folder)


def _size(piece: bytes) -> int | None:
    """Length of the record that starts like ``piece``, after its magic and without its end; None if it gives none.

    The blank line after a header is not in the piece if its block starts like a record.
    """
    end = piece.find(_BLANK) if _BLANK in piece else len(piece)
    for line in piece[:end].split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length" and value.strip().isdigit():
            return end + len(_BLANK) + int(value)
    return None


def _pieces(batches: Iterator[pa.RecordBatch], *more: str) -> Iterator[tuple]:
    """(split, more columns), position in the split and bytes of each piece between separators."""
    split, at = None, 0
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("path", "split", *more)]
        for key, piece in zip(zip(*columns, strict=True), batch.column("piece"), strict=True):
            if key[:2] != split:
                split, at = key[:2], 0
            piece = piece.as_py()
            if at == 0 and key[1] == 0:
                # Only a file's first record has no separator before it.
                at, piece = len(MAGIC), piece.removeprefix(MAGIC) if piece.startswith(MAGIC) else b""
            yield key, at, piece
            at += len(piece) + len(BETWEEN)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each candidate of a split where the chain that starts there leaves the split."""
    for (path, split), group in groupby(_pieces(batches), key=lambda p: p[0]):
        sizes, end = {}, 0
        for _, at, piece in group:
            sizes[at], end = _size(piece), at + len(piece) + len(BETWEEN)
        leaves: dict[int, int | None] = {}
        for at in reversed(sizes):
            after = None if sizes[at] is None else at + sizes[at] + len(BETWEEN)
            leaves[at] = after if after is None or after >= end else leaves.get(after)
        yield pa.record_batch(
            [pa.array([path] * len(leaves)), pa.array([split] * len(leaves), pa.int64()), pa.array([end] * len(leaves), pa.int64()),
             pa.array(leaves.keys(), pa.int64()), pa.array(leaves.values(), pa.int64())], ["path", "split", "size", "at", "to"],
        )


def _parse(record: bytes) -> dict:
    """Fields and payload of a whole record, from after its magic."""
    end = record.find(_BLANK)
    fields = dict.fromkeys(_FIELDS.values())
    http = False
    for line in record[:end].split(b"\r\n")[1:]:
        name, _, value = line.decode("utf-8", "replace").partition(":")
        if name.strip().lower() in _FIELDS:
            fields[_FIELDS[name.strip().lower()]] = value.strip()
        http |= name.strip().lower() == "content-type" and value.strip().startswith("application/http")
    block = record[end + len(_BLANK) :]
    return fields | {"payload": block.partition(_BLANK)[2] if http else block}


def _table(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"path": pa.string(), "at": pa.int64(), "whole": pa.bool_(), "part": pa.binary()} | dict.fromkeys(_FIELDS.values(), pa.string()) | {"payload": pa.binary()}
    return pa.record_batch([pa.array([r.get(c) for r in rows], k) for c, k in kinds.items()], list(kinds))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records of each split; parts of those that go on in the next split or come from the one before."""
    rows, held = [], 0
    for (path, _, base, entry), group in groupby(_pieces(batches, "base", "entry"), key=lambda p: p[0]):
        start, parts, size = None, [], 0
        for _, at, piece in group:
            if start is None and at != entry:
                rows.append({"path": path, "at": base + at, "whole": False, "part": piece})
                continue
            if start is None:
                start, parts, size = at, [], _size(piece)
                if size is None:
                    raise ValueError(f"{path}: the record at byte {base + at - len(MAGIC)} gives no length")
            parts.append(piece)
            if at + len(piece) >= start + size:
                record = BETWEEN.join(parts)[:size]
                rows.append({"path": path, "at": base + start, "whole": True} | _parse(record))
                entry, start = start + size + len(BETWEEN), None
            held += len(piece)
            if held > 1 << 24:
                yield _table(rows)
                rows, held = [], 0
        if start is not None:
            rows.append({"path": path, "at": base + start, "whole": False, "part": BETWEEN.join(parts), "type": "head"})
    yield _table(rows)


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path, at, parts in zip(*(batch.column(c).to_pylist() for c in ("path", "owner", "parts")), strict=True):
            record = BETWEEN.join(p["part"] for p in parts)
            rows.append({"path": path, "at": at} | _parse(record[: _size(record)]))
        yield _table(rows).drop_columns(["whole", "part"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all uncompressed WARC files in ``folder``.

    Returns path, at (the byte after the record's magic), type, record_id, uri,
    refers_to and payload (without HTTP headers). What looks like a record in a
    payload is payload. A record whose header gives no length hides all that follow
    it, so it fails the job with the file and the position.
    """
    pieces = spark.read.option("lineSep", BETWEEN.decode()).text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("piece")
    )
    links = materialize(pieces.mapInArrow(_links, "path string, split bigint, size bigint, at bigint, to bigint"), "links")
    by_file = Window.partitionBy("path").orderBy("split")
    splits = links.select("path", "split", "size").distinct().withColumn("base", F.sum("size").over(by_file) - F.col("size"))
    splits = materialize(splits, "splits")
    based = links.join(splits.drop("size"), ["path", "split"])
    jumps = based.select("path", (F.col("base") + F.col("at")).alias("at"), (F.col("base") + F.col("to")).alias("to"))
    reached = splits.filter("split = 0").select("path", F.lit(len(MAGIC)).cast("long").alias("at"))
    longest = splits.groupBy("path").count().agg(F.max("count")).first()[0] or 1
    for _ in range((longest - 1).bit_length()):
        # Those reached so far and those one jump on; jumps then double in length.
        reached = materialize(reached.unionByName(reached.join(jumps, ["path", "at"]).select("path", F.col("to").alias("at"))).filter("at is not null").distinct(), "reached")
        onward = jumps.select("path", F.col("at").alias("to"), F.col("to").alias("next"))
        jumps = materialize(jumps.join(onward, ["path", "to"]).select("path", "at", F.col("next").alias("to")), "jumps")
    entries = based.withColumn("start", F.col("base") + F.col("at")).join(reached.withColumnRenamed("at", "start"), ["path", "start"])
    entries = splits.select("path", "split", "base").join(entries.groupBy("path", "split").agg(F.min("at").alias("entry")), ["path", "split"], "left")
    # One row for each split of the input, which the driver has planned one by one anyway.
    known = pieces.join(F.broadcast(materialize(entries, "entries")), ["path", "split"])
    found = known.select("path", "split", "base", "entry", "piece").mapInArrow(_records, f"path string, at bigint, whole boolean, part binary, {_RECORD}")
    whole = found.filter("whole").drop("whole", "part")
    in_file = Window.partitionBy("path").orderBy("at")
    cut = (
        found.filter("not whole").select("path", "at", "part", F.last(F.when(F.col("type") == "head", F.col("at")), True).over(in_file).alias("owner"))
        .filter("owner is not null").groupBy("path", "owner").agg(F.sort_array(F.collect_list(F.struct("at", "part"))).alias("parts"))
    )
    return whole.unionByName(cut.mapInArrow(_join, f"path string, at bigint, {_RECORD}"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and describe each one from what the archives say."""
    archives = new_job_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages", "page_id", "url", "html"), archives)

    def page(name: str) -> Column:
        return F.regexp_extract(name, "^<urn:page:(.*)>$", 1).cast("long")

    records = materialize(read_archives(spark, archives).select(
        page("record_id").alias("page_id"), F.col("type").alias("record_type"), page("refers_to").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_digest"),
    ), "records")
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(
        responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"), "refers_to"
    )
    return responses.unionByName(revisits).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
