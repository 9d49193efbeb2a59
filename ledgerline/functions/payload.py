"""Column expressions that decode message payloads into records and back.

Everything here is a built-in Spark expression, so decoding runs inside the
JVM and inside whole-stage code generation where Spark supports it.

A payload is valid when it is non-empty UTF-8 text holding exactly one JSON
object (JSON white space around it allowed) with a non-null ``uid`` and no
field longer than ``MAX_CHARS`` code points. Keys match case-sensitively,
other keys are ignored, missing keys and JSON nulls decode to NULL, and a
non-string JSON value decodes to its JSON text (``{"uid": 7}`` gives "7").

Spark's JSON reader stops after the first complete value and ignores what
follows it, so strictness comes from parsing the text wrapped in two ways:

* ``[`` text ``]`` must give exactly one element, and it must be an object.
  Trailing text starting with ``,`` yields more elements, and trailing text
  starting with anything but ``]`` is a syntax error.
* When the text contains ``]``, ``{"k":`` text ``}`` must also parse. Here a
  trailing ``]`` is a syntax error, so no trailing text survives both.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schema import MAX_CHARS, PAYLOAD_FIELDS, PAYLOAD_SCHEMA, RECORD_COLS

# Reasons a message is rejected, in the order they are tested.
REASONS = ("empty", "encoding", "malformed", "null_id", "too_long")

# Strict JSON: no single quotes, no NaN/Infinity (the other lenient Jackson
# features are already off by default in Spark).
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}

_WRAPPED_SCHEMA = T.ArrayType(PAYLOAD_SCHEMA)
_PROBE_SCHEMA = T.StructType([T.StructField("k", T.StringType())])


def payload_text(value: Column) -> Column:
    """The payload bytes as a string (no validation; see ``is_utf8``)."""
    return value.cast("string")


def is_empty(value: Column) -> Column:
    """True for a NULL or zero-byte payload."""
    return value.isNull() | (F.length(value) == 0)


def is_utf8(text: Column) -> Column:
    """True when the text (cast from bytes) is valid UTF-8."""
    return F.is_valid_utf8(text)


def parse_single_object(text: Column) -> Column:
    """Parse a payload that must be exactly one JSON object.

    Returns the five payload fields as a struct, or NULL when the text is not
    exactly one JSON object. Only call on valid UTF-8 text.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), _WRAPPED_SCHEMA, JSON_OPTIONS)
    probe = F.from_json(F.concat(F.lit('{"k":'), text, F.lit("}")), _PROBE_SCHEMA, JSON_OPTIONS)
    no_trailing = F.when(F.instr(text, "]") == 0, F.lit(True)).otherwise(probe["k"].isNotNull())
    # An array function takes the parsed value once, where naming it again would parse again.
    only = F.reduce(wrapped, F.struct(F.lit(0).alias("n"), F.lit(None).cast(PAYLOAD_SCHEMA).alias("o")), lambda a, o: F.struct((a["n"] + 1).alias("n"), o.alias("o")), lambda a: F.when(a["n"] == 1, a["o"]))
    return F.when(no_trailing, only)


def fields_of_any_case(text: Column) -> Column:
    """The payload fields of a JSON object whose keys may differ in case.

    A field is the value under its exact key, else under the only key that is
    equal but for the case of ASCII letters, else NULL.
    """
    entries = F.map_entries(F.from_json(text, "map<string,string>", JSON_OPTIONS))

    def field(name: str) -> Column:
        exact = F.filter(entries, lambda e: e["key"] == name)
        similar = F.filter(entries, lambda e: F.translate(e["key"], ascii_uppercase, ascii_lowercase) == name)
        only = F.size(F.array_distinct(F.transform(similar, lambda e: e["key"]))) == 1
        return F.when(F.size(exact) > 0, F.element_at(exact, -1)["value"]).when(only, F.element_at(similar, -1)["value"])

    return F.struct(*[field(name).alias(name) for name in PAYLOAD_FIELDS])


def too_long(fields: list) -> Column:
    """True when any of the given string columns exceeds MAX_CHARS code points."""
    return F.greatest(*[F.coalesce(F.char_length(c), F.lit(0)) for c in fields]) > MAX_CHARS


def encode_record(cols=RECORD_COLS) -> Column:
    """UTF-8 JSON bytes of one object with keys uid, address1, city, postcode,
    decision; NULL fields are written as JSON null."""
    named = [F.col(c).alias(k) for c, k in zip(cols, PAYLOAD_FIELDS)]
    return F.to_json(F.struct(*named), {"ignoreNullFields": "false"}).cast("binary")
