"""JSON price files given as text, in either layout, read into typed records.

A delivered JSON file is one row ``(file_name, body)``. Its layout is either a
*document* (one JSON value: an array whose elements are the records, or a lone
object) or *lines* (one record per line). The layout comes from the sender when
declared, else from the first non-blank line: a complete object on its own
means lines. A folder of JSON files without a catalogue is read by
:func:`read_json_folder`, which judges each file as a whole.

Both layouts are parsed by Spark's JSON and VARIANT functions, so a record's
field types are checked exactly: a JSON number is a number, the text ``"12,50"``
is not. A key that a record repeats is valid JSON; its last value counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.functions.formats import STRICT_JSON, is_complete_object, json_layout_col
from feedframe.sources.readers import files_by_json_layout
from feedframe.sources.text_files import read_lines

# Nested object some senders add to a record.
META_TYPE = "struct<canal:string,tags:array<string>>"

# The fields of a record, each with the type that its JSON text gives it.
_FIELDS = "field1 variant, group_key variant, prix variant, meta variant"

# A string in a list of records that may look like a record once it is unquoted.
_QUOTED_BRACE = r'"\s*(\{|\\)'

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def with_layout(docs: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Add ``layout``: the declared ``json_layout`` when given, else the detected one."""
    if layouts is not None:
        docs = docs.join(layouts.select("file_name", "json_layout"), "file_name", "left")
    else:
        docs = docs.withColumn("json_layout", F.lit(None).cast("string"))
    declared = F.lower(F.col("json_layout"))
    return docs.withColumn(
        "layout",
        F.when(declared.isin("document", "lines"), declared).otherwise(json_layout_col("body")),
    ).drop("json_layout")


def parsed(text: Column) -> Column:
    """The known fields of a text that is one JSON object, else NULL."""
    return F.when(is_complete_object(text), F.from_json(text, _FIELDS, STRICT_JSON))


def line_records(docs: DataFrame) -> DataFrame:
    """Records of JSON Lines files: one per non-blank physical line.

    Returns ``file_name``, ``record_no`` (the physical line number) and ``text``.
    """
    lines = docs.select("file_name", F.posexplode(F.split("body", "\n")).alias("pos", "line"))
    return _text_records(lines.select("file_name", (F.col("pos") + 1).alias("line_no"), "line"))


def _text_records(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace("line", r"\r\z", "").alias("text")
    records = lines.select("file_name", F.col("line_no").cast("bigint").alias("record_no"), text)
    return records.where(F.trim(F.col("text"), F.lit(" \t\r\n")) != "")


def document_records(docs: DataFrame) -> DataFrame:
    """Records of JSON documents: the elements of a top-level array, or a lone object.

    A document that is neither yields one record holding its text, which is no object.
    The document is cut into its elements as text first, so only single
    records are parsed into VARIANT values.
    """
    body = F.trim(F.col("body"), F.lit(" \t\r\n\ufeff"))
    typed = F.when(body.rlike(_QUOTED_BRACE), F.transform(F.from_json(body, "array<variant>", STRICT_JSON), lambda x: F.to_json(x)))
    elements = F.when(body.startswith("["), F.coalesce(typed, F.from_json(body, "array<string>", STRICT_JSON)))
    lone = F.when(is_complete_object(body), F.array(body))
    items = docs.select("file_name", F.posexplode(F.coalesce(elements, lone, F.array("body"))).alias("pos", "text"))
    return items.select("file_name", (F.col("pos") + 1).cast("bigint").alias("record_no"), "text")


def record_fields(v: Column) -> dict[str, Column]:
    """Typed fields of one record given by :func:`parsed`.

    ``field1``: a whole JSON number, else NULL. ``group_key``: a JSON string,
    else NULL. ``prix``: a JSON number, else NULL. ``prix_text``: a price given
    as a JSON string, else NULL. ``meta``: the nested object.
    ``bad_prix``: prix is present, not null and not a number.
    """
    k_f1, k_gk, k_px = (F.schema_of_variant(v[key]) for key in ("field1", "group_key", "prix"))
    f1_d = F.try_variant_get(v["field1"], "$", "double")
    return {
        "field1": F.when(
            k_f1.rlike(_NUMERIC) & (f1_d == F.floor(f1_d)),
            F.try_variant_get(v["field1"], "$", "bigint"),
        ),
        "group_key": F.when(k_gk == "STRING", F.try_variant_get(v["group_key"], "$", "string")),
        "prix": F.when(k_px.rlike(_NUMERIC), F.try_variant_get(v["prix"], "$", "double")),
        "prix_text": F.when(k_px == "STRING", F.try_variant_get(v["prix"], "$", "string")),
        "meta": F.try_variant_get(v["meta"], "$", META_TYPE),
        "bad_prix": F.coalesce(k_px.isNotNull() & (k_px != "VOID") & ~k_px.rlike(_NUMERIC), F.lit(False)),
    }


def read_json_docs(docs: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Every record of every JSON file, whatever its layout.

    Returns ``file_name``, ``layout``, ``record_no`` (array position for
    documents, physical line for lines), ``field1``, ``group_key``, ``prix``,
    ``prix_text``, ``meta``, ``bad_prix`` and ``corrupt_record`` (the text of a record that
    does not parse as an object, else NULL).
    """
    docs = with_layout(docs.select("file_name", "body"), layouts)
    lines = line_records(docs.where(F.col("layout") == "lines")).withColumn("layout", F.lit("lines"))
    documents = document_records(docs.where(F.col("layout") == "document")).withColumn(
        "layout", F.lit("document")
    )
    # A file arrives as one row; the text of its records is spread over tasks
    # before it is parsed, so one large file is not parsed by a single task.
    return _typed_records(lines.unionByName(documents).repartition("file_name", "record_no"))


def read_json_folder(
    spark: SparkSession,
    path: str,
    *,
    name: Callable[[Column], Column] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Every record of the JSON files stored under ``path``, each file read in its own layout.

    A file that is one JSON value as a whole is a document; any other has one record per line, so a damaged line
    costs no other record. Columns as in :func:`read_json_docs`; ``name`` turns a file's full path into its
    ``file_name``. Files of lines are read in parallel splits, documents one per task.
    """
    opts = {"recursiveFileLookup": "true", **dict(options or {})}
    files = files_by_json_layout(spark, path, opts)
    file_name = name(F.col("_metadata.file_path")) if name else F.col("_metadata.file_path")
    parts = []
    if by_line := files.get("lines"):
        parts.append(_text_records(read_lines(spark, by_line, name=name, options=opts)).withColumn("layout", F.lit("lines")))
    if whole := files.get("document", []):
        docs = spark.read.options(**opts).text(whole, wholetext=True).select(file_name.alias("file_name"), F.col("value").alias("body"))
        parts.append(document_records(docs).withColumn("layout", F.lit("document")).repartition("file_name", "record_no"))
    if not parts:
        parts.append(spark.createDataFrame([], "file_name string, record_no bigint, text string, layout string"))
    return _typed_records(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))


def _typed_records(records: DataFrame) -> DataFrame:
    records = records.withColumn("_v", parsed(F.col("text")))
    fields = record_fields(F.col("_v"))
    return records.select(
        "file_name",
        "layout",
        "record_no",
        *[c.alias(name) for name, c in fields.items()],
        F.when(F.col("_v").isNull(), F.col("text")).alias("corrupt_record"),
    )
