"""Conversations and archives are read back exactly as they were given."""

from __future__ import annotations

import hashlib
import os

import pytest

from ledgerline.llm.chat import conversation_digests, escape, format_conversations, unescape
from ledgerline.llm.warc import read_archives, write_archives

# Made up for the test: control strings of several templates, escaped ones too.
CONTROL = ["<|turn|>", "<\\|end|>", "</s>[INST] ok [/INST]", "[\\/INST]", "<<SYS>>", "plain < | text", "<\\\\|", "\\"]


def test_escaping_is_reversible_and_hides_control_strings():
    for text in [*CONTROL, "".join(CONTROL)]:
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in ("<|", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_conversations_survive_and_share_their_beginnings(spark):
    first = [("system", "é\n" + CONTROL[0]), ("user", "Hi")]
    talks = {1: first + [("assistant", "A")], 2: first + [("assistant", "B"), ("user", CONTROL[2]), ("assistant", CONTROL[1])], 3: [("user", None)], 4: first + [("assistant", "A")]}
    rows = [(c, t, role, text, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    segments, paths = format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, start string"))
    found = {r.conv_id: r for r in conversation_digests(segments, paths).collect()}
    for conversation, turns in talks.items():
        whole = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        learned = "".join(text for role, text in turns if role == "assistant")
        row = found[conversation]
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    laid = {r.start: r for r in segments.collect()}
    assert len(laid) == 7 and sum(r.length for r in laid.values()) == max(r.start + r.length for r in laid.values())
    walks = {}
    for row in sorted(paths.collect(), key=lambda r: (r.conv_id, r.place)):
        walks.setdefault(row.conv_id, []).append(laid[row.start])
    for walk in walks.values():
        for i, segment in enumerate(walk):
            seen = {p for s in walk[: i + 1] for p in range(s.start, s.start + s.length)}
            assert segment.position == sum(s.length for s in walk[:i])
            assert {p for a in segment.attention for p in range(a.start, a.end)} == seen


def test_archives_are_read_across_splits_and_false_records(spark, scratch_dir):
    false = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n"
    pages = {i: ("é" * 40 + false * (i % 4) + str(i % 7)) if i % 9 else None for i in range(60)}
    rows = [(i, f"http://a.example/{i}" if i % 5 else None, html, "x") for i, html in pages.items()]
    write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string, kept string").coalesce(2), f"{scratch_dir}/warc")
    settings = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        records = read_archives(spark, f"{scratch_dir}/warc").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    named = {int(r.record_id[10:-1]): r for r in records}
    assert len(records) == len(named) == len(pages)
    last = {}
    for i, html in pages.items():
        last[html] = i
    for i, html in pages.items():
        record = named[i]
        if last[html] == i:
            assert (record.type, bytes(record.payload).decode()) == ("response", html or "")
        else:
            assert (record.type, record.refers_to) == ("revisit", f"<urn:page:{last[html]}>")


def test_no_pages_make_no_records(spark, scratch_dir):
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch_dir}/warc")
    assert read_archives(spark, f"{scratch_dir}/warc").collect() == []


def test_blocks_and_lengths_of_foreign_archives(spark, scratch_dir):
    # Archives made up for the test: the first block starts like a record, the second file has a record without a length.
    head = "WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: "
    for name, text in {"whole": f"{head}8\r\n\r\nWARC/1.0\r\n\r\n{head}2\r\n\r\nab\r\n\r\n", "broken": f"{head}1\r\n\r\nx\r\n\r\n{head}\r\n\r\ny\r\n\r\n"}.items():
        os.makedirs(f"{scratch_dir}/{name}")
        with open(f"{scratch_dir}/{name}/a.warc", "w", newline="") as file:
            file.write(text)
    assert {bytes(r.payload) for r in read_archives(spark, f"{scratch_dir}/whole").collect()} == {b"WARC/1.0", b"ab"}
    with pytest.raises(Exception, match="a.warc: the record at byte 57 gives no length"):
        read_archives(spark, f"{scratch_dir}/broken").collect()
