"""Language, personal data, secrets, pages: small rows with known answers."""

from __future__ import annotations

import random
import re
import string
import time

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.html_text import main_text
from ledgerline.llm.language import Classifier, document_languages, keep_known_languages, learn_profiles, with_language
from ledgerline.llm.personal_data import luhn, mod_97, personal_spans, with_personal_data
from ledgerline.llm.secrets import learn_limits, randomness, redact_secrets, with_secrets

ROWS = "doc_id bigint, text string, lang string, found string"


def test_every_labelled_text_teaches(spark):
    # Texts made up for the test: most are alike, a hundred have a letter of their own.
    letters = [chr(0x4E00 + i) for i in range(100)]
    rows = [(i, letters[i // 34] if i % 34 == 0 else "a", "x") for i in range(3400)]
    profile = learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))["x"]
    assert {ord(letter) for letter in letters} <= set(profile)


def test_held_out_documents_get_their_language(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, small_dir).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found) > 0


def test_texts_without_letters_are_undetermined_and_dropped(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en", "x"), (2, None, "en", "x"), (3, "42 !!", None, "x"), (None, "le chat et le chien", "fr", "x")], ROWS)
    profiles = learn_profiles(docs)
    assert {r.doc_id: r.lang_pred for r in with_language(docs, profiles).collect()} == {1: "en", 2: "und", 3: "und", None: "fr"}
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, None}
    unlabelled = keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r.doc_id for r in unlabelled.collect()} == {1, None}
    assert keep_known_languages(spark, docs.limit(0), "").collect() == []


# Made up for the test: random letters and digits.
NOISE = [" ".join("".join(random.Random(9 * i + k).choices(symbols, k=7)) for k in range(60)) for i, symbols in enumerate((string.ascii_lowercase, "0123456789abcdef"))]
FOREIGN = [
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
    "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler.",
]


def test_other_languages_and_noise_are_dropped(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    known = ["The end", "Der Hund", "All human beings are born free and equal in dignity and rights.", "Alle Menschen sind frei und gleich an Würde und Rechten geboren."]
    added = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(known + FOREIGN + NOISE)], "doc_id bigint, text string, lang string")
    kept = {r.doc_id for r in keep_known_languages(spark, docs.unionByName(added), "").collect()}
    assert kept == {r.doc_id for r in docs.filter("text rlike '[A-Za-z]'").collect()} | {-1 - i for i in range(len(known))}


def test_equal_distances_go_to_the_first_language():
    assert Classifier({"b": [5], "a": [5]}).predict("zzz")[0] == "a"


def test_personal_data_needs_its_checks():
    # All made up for the test.
    text = "a.b@c.example.org 10.0.0.1, 300.1.1.1, 4111 1111 1111 1111, 4111 1111 1111 1112, +49 (30) 1234567"
    assert [s.kind for s in personal_spans(text)] == ["email", "ip", "card", "phone"]
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod_97("DE89370400440532013000") and not mod_97("DE88370400440532013000")
    assert [s.kind for s in personal_spans("account DE89 3704 0044 0532 0130 00.")] == ["iban"]
    assert [s.kind for s in personal_spans("My SSN is 078-05-1120.")] == ["identity"]
    assert personal_spans("Part 078-05-1120.") == personal_spans("") == personal_spans(None) == []
    assert personal_spans("a" * 300_000 + "@") == personal_spans("1" * 100_000) == []


@pytest.mark.parametrize("text", ["{} BIC COBADEFFXXX", "{} 2024", "REF AB12 {} AND MORE", "{} {}", "{}"])
def test_accounts_are_found_between_capitals_and_numbers(text):
    # Account numbers made up for examples, as printed in groups and in one piece.
    for account in ("DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"):
        line = text.replace("{}", account)
        assert [line[s.start : s.end] for s in personal_spans(line) if s.kind == "iban"] == [account] * text.count("{}")


def test_long_numbers_take_no_time():
    start = time.monotonic()
    for text in ("0" + "1" * 5000 + ".", "0" + " 12" * 3000 + ".", "(0" * 3000, "+" + "1 " * 5000, "1" + ".1" * 5000):
        personal_spans(text)
    assert time.monotonic() - start < 2
    for number in ("030 1234567", "(030) 1234567", "0301234567", "030/123 45 67", "(030)1234567"):
        assert [s.kind for s in personal_spans(f"phone {number} now")] == ["local_phone"], number


def plain_spans(text):
    """The kinds that need no context, by one plain pattern each."""
    email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ip = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(n) <= 255 for n in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    card = [m.span() for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    phone = [m.span() for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return [(kind, *span) for kind, spans in (("email", email), ("ip", ip), ("card", card), ("phone", phone)) for span in spans]


def test_base_kinds_equal_plain_patterns():
    rng = random.Random(9)
    for alphabet, length in (("a@.-+", 14), ("a1@.%", 20), ("12.", 16), ("25.1 ", 24), ("0123456789 -", 24), ("+0123 ().-", 26)):
        for _ in range(4000):
            text = "".join(rng.choices(alphabet, k=rng.randrange(length)))
            found = [(s.kind, s.start, s.end) for s in personal_spans(text) if s.kind in ("email", "ip", "card", "phone")]
            assert sorted(found) == sorted(plain_spans(text)), text


def test_personal_data_keeps_every_row(spark):
    docs = spark.createDataFrame([(1, "x@y.example", "en", "f"), (1, "x@y.example", "en", "f"), (None, None, None, None)], ROWS)
    assert sorted(len(r.found) for r in with_personal_data(docs).collect()) == [0, 1, 1]


# Made up for the test: a random key, and names with digits that are no keys.
KEY = "".join(random.Random(2).choices(string.ascii_letters + string.digits, k=32))
NAMES = ["annual_report_of_the_company_2024", "zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzz1", "version-version-version-version-1"]


def test_random_keys_are_told_from_names(spark):
    docs = spark.createDataFrame([(1, f"see {KEY} there", "en", "kept")] + [(2 + i, f"see {n} there", "en", "kept") for i, n in enumerate(NAMES)], ROWS)
    p = {r.doc_id: r.p for r in docs.select("doc_id", randomness(F.split("text", " ")[1]).alias("p")).collect()}
    assert p[1] > 0.05 > max(p[2], p[3], p[4])
    found = with_secrets(docs, learn_limits(docs)).filter("size(found) > 0").collect()
    assert [r.doc_id for r in found] == [1] and [tuple(s)[0::2][:2] for s in found[0].found] == [(4, 4 + len(KEY))]


def test_random_strings_are_rarely_called_uneven(spark):
    rng = random.Random(5)
    for symbols, length in ((string.ascii_letters + string.digits, 32), ("0123456789abcdef", 40)):
        keys = spark.createDataFrame([("".join(rng.choices(symbols, k=length)),) for _ in range(800)], "key string")
        few = keys.agg(F.avg((randomness(F.col("key")) < 0.05).cast("int"))).first()[0]
        assert few < 0.08


def test_redaction_changes_only_secrets(spark):
    docs = spark.createDataFrame([(1, 'é token = "abcdef0123456789abcdef0123" z', "en", "kept"), (2, None, None, None), (3, "plain", "en", "kept")], ROWS)
    out = redact_secrets(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: (r.text, r.found) for r in out.collect()} == {1: ('é [secret]" z', "kept"), 2: (None, None), 3: ("plain", "kept")}
    assert redact_secrets(docs.limit(0)).collect() == []


PAGE = """<html><head><title>T</title></head><body><nav>Home</nav><div class="post-{n}"><h1>Head {n}</h1>
<p>First  &amp; <b>bold</b> text,<br>long enough to count.<p>Second one.<script>var a = "<p>no</p>"</script>
<div class="share">Share</div></div><div class="comments"><p>A reader's very long comment, longer than all the rest of the page together.</p></div>"""


def test_pages_are_read_as_their_host_is(spark):
    rows = [(n, "http://h.example/x", PAGE.replace("{n}", str(n)), "x") for n in range(5)]
    rows += [(7, None, None, "x"), (8, "http://h.example/y", "<div class='post-9'><p>Tiny</p></div><div class='other'><p>Something much longer than that</p></div>", "x")]
    found = {r.page_id: (r.text, r.n_chars) for r in main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, path string")).collect()}
    text = "Head 3\n\nFirst & bold text, long enough to count.\n\nSecond one."
    assert found[3] == (text, len(text))
    assert found[7] == ("", 0) and found[8] == ("Tiny", 4)


SPLIT = {
    "http://a.example/": "<article><h1>Head</h1><div class=lead><p>What it says in short.</p></div><div class=body>{}</div></article>",
    "http://b.example/": "<div class=post><h2>Head</h2><div class=lead>What it says in short.</div><div class=body>{}</div></div><div class=more>More</div>",
    "http://c.example/": "<article><h1>Head</h1><p>What it says in short.</p><ul>{}</ul></article>",
}


def test_articles_split_over_containers_are_read_whole(spark):
    long = [f"Part {n} has many more words than all that stands above it." for n in range(9)]
    rows = [(n, url, html.format("".join(f"<li>{t}</li>" if "<ul>" in html else f"<p>{t}</p>" for t in long))) for n, (url, html) in enumerate(SPLIT.items())]
    found = {r.page_id: r.text.split("\n\n") for r in main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {n: ["Head", "What it says in short.", *long] for n in range(3)}


def test_parts_of_an_article_are_not_dropped_for_one_word(spark):
    work = "<section class=related-work><h2>Related work</h2><p>Others did <a href=x>this</a> before, in much the same way.</p></section>"
    links = "<div class=related><a href=a>Another article</a> <a href=b>And one more</a></div>"
    html = f"<article><h1>Head</h1><p>What was found, at some length.</p>{work}{links}</article>"
    text = main_text(spark.createDataFrame([(1, "http://a.example/", html)], "page_id int, url string, html string")).first().text
    assert text == "Head\n\nWhat was found, at some length.\n\nRelated work\n\nOthers did this before, in much the same way."


@pytest.mark.parametrize("html", ["<", "<p", "a<b", "<p class='x", "</p></div>", "<!-- open", "<script>x", "<li><li><ul><li>x"])
def test_broken_markup_is_read(html):
    from ledgerline.llm.html_text import parse, text_at

    assert isinstance(text_at(*parse(html), None), str)
