"""Record files: JSON documents holding an array of records (or one record).

Files are read as whole texts, one row per file (``spark.read.text`` with
``wholetext`` for a folder, or a table with file_name and body). Parsing is
per file and parallel across files; each element becomes one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.payload import JSON_OPTIONS, encode_record, parse_single_object, too_long
from ledgerline.schema import PAYLOAD_FIELDS, PAYLOAD_SCHEMA, RECORD_COLS

_ONE_VALUE = T.ArrayType(T.StringType())
_END = T.StructType([T.StructField("end", T.StringType())])


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of record files as (file_name, body, modified_at)."""
    df = spark.read.option("wholetext", "true").text(path)
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def _strict_single_value(text) -> F.Column:
    """True when the text is exactly one JSON value (white space around it).

    No text with something after its first value can stand both as a member of
    an object and as the element of an array. The value itself is skipped, so a
    large file is not copied.
    """
    member, element = (
        F.from_json(F.concat(F.lit(before), text, F.lit(after)), _END, JSON_OPTIONS)["end"]
        for before, after in (('{"value":', ',"end":"1"}'), ('{"value":[', '],"end":"1"}'))
    )
    return F.coalesce((member == "1") & (element == "1"), F.lit(False))


def _elements(array: F.Column) -> F.Column:
    """The payload fields of each element of a JSON array; NULL for an element that is no object."""
    objects = F.from_json(array, T.ArrayType(PAYLOAD_SCHEMA), JSON_OPTIONS)
    # One element of another kind makes that NULL. Then each element's text is
    # parsed alone, and the variant tells an object from a string that looks like one.
    texts = F.from_json(array, _ONE_VALUE, JSON_OPTIONS)
    kinds = F.transform(
        F.try_variant_get(F.try_parse_json(array), "$", "array<variant>"), lambda e: F.schema_of_variant(e).startswith("OBJECT")
    )
    mixed = F.zip_with(
        texts, kinds, lambda text, is_object: F.when(F.coalesce(is_object, F.lit(True)), parse_single_object(text))
    )
    return F.coalesce(objects, mixed, F.transform(texts, parse_single_object))


def object_texts(text: F.Column) -> F.Column:
    """The JSON text of each object in a text that is one object or an array, NULL for other elements.

    NULL if the text is anything else.
    """
    first = F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)
    texts = F.from_json(text, _ONE_VALUE, JSON_OPTIONS)
    kinds = F.transform(
        F.try_variant_get(F.try_parse_json(text), "$", "array<variant>"), lambda e: F.schema_of_variant(e).startswith("OBJECT")
    )
    # Without kinds, as for repeated keys, an element's own text has to tell.
    objects = F.transform(texts, lambda t, i: F.when(F.coalesce(F.get(kinds, i), F.lit(True)) & parse_single_object(t).isNotNull(), t))
    return F.when(_strict_single_value(text), F.when(first == "[", objects).when(first == "{", F.array(text)))


def file_elements(files: DataFrame) -> DataFrame:
    """Classify each file and list its elements.

    Output per file: file_name, status ('array', 'object' or 'unreadable') and
    ``elements``, an array with the payload fields of each element, NULL where
    it is no object. A leading byte-order mark and surrounding white space are
    ignored. In an array that mixes objects with other kinds and is too large
    for a variant (128 MB) or repeats a key, a string holding the text of an
    object counts as that object.
    """
    body = F.col("body")
    text = F.when(body.startswith("\ufeff"), F.substring(body, 2, 2**31 - 1)).otherwise(body)
    first = F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)
    status = (
        F.when(~_strict_single_value(text), "unreadable")
        .when(first == "[", "array")
        .when(first == "{", "object")
        .otherwise("unreadable")
    )
    parsed = files.select("file_name", text.alias("_t"), F.coalesce(status, F.lit("unreadable")).alias("status"))
    return parsed.select(
        "file_name",
        "status",
        F.when(F.col("status") == "array", _elements(F.col("_t")))
        .when(F.col("status") == "object", F.array(parse_single_object(F.col("_t"))))
        .otherwise(F.array().cast(T.ArrayType(PAYLOAD_SCHEMA)))
        .alias("elements"),
    )


def object_elements(files: DataFrame) -> DataFrame:
    """One row per JSON-object element of a readable file: file_name, item and
    the five fields decoded by the payload rules (no validity filter)."""
    el = file_elements(files).select("file_name", F.posexplode("elements").alias("item", "_o")).filter("_o is not null")
    return el.select("file_name", "item", *[F.col("_o")[p].alias(r) for p, r in zip(PAYLOAD_FIELDS, RECORD_COLS)])


def kept_elements(files: DataFrame) -> DataFrame:
    """Elements that are valid records: non-null uid and no field over the limit."""
    el = object_elements(files)
    return el.filter(F.col("id").isNotNull() & ~too_long([F.col(c) for c in RECORD_COLS]))


def validate_files(files: DataFrame) -> DataFrame:
    """Per file: status, number of elements and number of valid records."""
    el = file_elements(files)
    valid = kept_elements(files).groupBy("file_name").agg(F.count(F.lit(1)).alias("_valid"))
    return el.join(valid, on="file_name", how="left").select(
        "file_name",
        "status",
        F.size("elements").cast("long").alias("elements"),
        F.coalesce(F.col("_valid"), F.lit(0)).cast("long").alias("valid"),
    )


def publish_messages(files: DataFrame) -> DataFrame:
    """Keyless UTF-8 JSON messages, one per object element, as a producer sends
    them: file_name, item, key (NULL) and value."""
    el = object_elements(files)
    return el.select("file_name", "item", F.lit(None).cast("binary").alias("key"), encode_record().alias("value"))


# Reference SQL (DuckDB dialect) used by the tests.
FILE_ELEMENTS_SQL = r"""
WITH f AS (
  SELECT file_name, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS t
  FROM record_files
),
g AS (
  -- DuckDB's parser accepts trailing commas, which are not JSON.
  SELECT file_name, t, coalesce(json_valid(t), false) AND NOT regexp_matches(t, ',\s*[\]}]') AS ok FROM f
),
h AS (SELECT file_name, t, ok, CASE WHEN ok THEN try(json_type(t)) END AS ty FROM g),
st AS (
  SELECT file_name, t,
         CASE WHEN ty = 'ARRAY' THEN 'array' WHEN ty = 'OBJECT' THEN 'object' ELSE 'unreadable' END AS status
  FROM h
),
el AS (
  SELECT file_name, CAST(i AS INTEGER) AS item, json_extract(t, '$[' || i || ']') AS e
  FROM st, range(CAST(json_array_length(CASE WHEN status = 'array' THEN t ELSE '[]' END) AS BIGINT)) AS r(i)
  UNION ALL
  SELECT file_name, 0 AS item, CAST(t AS JSON) AS e FROM st WHERE status = 'object'
),
objs AS (
  SELECT file_name, item,
         json_extract_string(e, '$.uid') AS id, json_extract_string(e, '$.address1') AS address1,
         json_extract_string(e, '$.city') AS city, json_extract_string(e, '$.postcode') AS postcode,
         json_extract_string(e, '$.decision') AS decision
  FROM el WHERE json_type(e) = 'OBJECT'
),
kept AS (
  SELECT * FROM objs
  WHERE id IS NOT NULL AND greatest(length(id), coalesce(length(address1), 0), coalesce(length(city), 0),
                                    coalesce(length(postcode), 0), coalesce(length(decision), 0)) <= 100
)
"""

RECORD_FILE_INGEST_SQL = FILE_ELEMENTS_SQL + "SELECT * FROM kept"

RECORD_FILE_VALIDATION_SQL = FILE_ELEMENTS_SQL + """
SELECT st.file_name, st.status,
       CAST(CASE st.status WHEN 'array' THEN json_array_length(st.t) WHEN 'object' THEN 1 ELSE 0 END AS BIGINT) AS elements,
       (SELECT count(*) FROM kept k WHERE k.file_name = st.file_name) AS valid
FROM st
"""
