"""Framed JSON log records: decode with quarantine, and encode for publishing.

A framed value is one zero byte, a 4-byte big-endian schema id, then UTF-8 JSON. Decoding
checks the frame, the encoding, the JSON syntax and every required field's JSON type
(using Spark's variant type, so ``"43"`` is not accepted where an integer is required),
and splits rows into good rows and quarantined rows with a reason. Each input row lands
in exactly one of the two outputs.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FRAME_HEADER_BYTES = 5

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_TYPES = _INTEGER_TYPES + ["FLOAT", "DOUBLE"]


@dataclass(frozen=True)
class Field:
    """A required JSON field: output name, JSON path and kind.

    Kinds: ``string``, ``integer``, ``boolean``, ``number`` and ``timestamp`` (ISO-8601
    text with an offset, returned as the instant it denotes).
    """

    name: str
    path: str
    kind: str


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _type_ok(t: Column, kind: str) -> Column:
    if kind in ("string", "timestamp"):
        return t == "STRING"
    if kind == "boolean":
        return t == "BOOLEAN"
    if kind == "integer":
        return t.isin(_INTEGER_TYPES)
    if kind == "number":
        return t.isin(_NUMBER_TYPES) | t.startswith("DECIMAL")
    raise ValueError(f"unknown field kind {kind!r}")


def _extract(v: Column, f: Field) -> Column:
    if f.kind == "string":
        return F.try_variant_get(v, f.path, "string")
    if f.kind == "timestamp":
        return F.try_to_timestamp(F.try_variant_get(v, f.path, "string"))
    if f.kind == "boolean":
        return F.try_variant_get(v, f.path, "boolean")
    if f.kind == "integer":
        return F.try_variant_get(v, f.path, "bigint")
    return F.try_variant_get(v, f.path, "double")


def whole_json(text: Column) -> Column:
    """The JSON value that ``text`` is, or NULL. Parsers stop after a value and ignore text behind it, so the
    value is read as the first of two elements; the second, the text's own hash, is only found if nothing else follows."""
    seal = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(listed, "$[1]", "bigint") == seal, F.try_variant_get(listed, "$[0]", "variant"))


def decode_json_log(log: DataFrame, fields: Sequence[Field], keep: Sequence[str],
                    value_col: str = "value", framed: bool = True,
                    reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Split a log into ``(good, quarantined)``.

    Good rows hold ``keep`` columns then one typed column per field. Quarantined rows hold
    ``keep`` columns and ``reason`` (null_value, unframed, invalid_utf8, malformed_json,
    missing_or_mistyped:<field>, bad_timestamp:<field>).
    """
    value = F.col(value_col)
    if framed:
        header_ok = (F.octet_length(value) > FRAME_HEADER_BYTES) & \
                    (F.substring(value, 1, 1) == F.lit(bytearray(b"\x00")))
        text = F.substring(value, F.lit(FRAME_HEADER_BYTES + 1), F.octet_length(value)).cast("string")
    else:
        header_ok = F.lit(True)
        text = value.cast("string")
    # The parse sits in a generator: Catalyst cannot push the good/bad filters below it,
    # so the JSON is parsed once per row instead of once per branch of the reason CASE.
    parsed = F.inline(F.array(F.struct(text.alias("_text"), whole_json(text).alias("_v"))))
    x = log.select("*", parsed)
    v = F.col("_v")

    reason = F.when(value.isNull(), F.lit("null_value")).when(~header_ok, F.lit("unframed")) \
              .when(~F.is_valid_utf8(F.col("_text")), F.lit("invalid_utf8")) \
              .when(v.isNull(), F.lit("malformed_json"))
    for f in fields:
        reason = reason.when(~F.coalesce(_type_ok(_json_type(v, f.path), f.kind), F.lit(False)),
                             F.lit(f"missing_or_mistyped:{f.name}"))
    for f in fields:
        if f.kind == "timestamp":
            reason = reason.when(_extract(v, f).isNull(), F.lit(f"bad_timestamp:{f.name}"))
    x = x.withColumn(reason_col, reason)

    good = x.where(F.col(reason_col).isNull()).select(*keep, *[_extract(v, f).alias(f.name) for f in fields])
    bad = x.where(F.col(reason_col).isNotNull()).select(*keep, reason_col)
    return good, bad


def frame_header(schema_id: int) -> bytes:
    """The 5-byte frame header for ``schema_id``: a zero byte and the id, big-endian."""
    return b"\x00" + struct.pack(">I", schema_id)


def encode_json_log(df: DataFrame, key_cols: Sequence[str], schema_id: int) -> DataFrame:
    """Keyed, framed JSON records: key = UTF-8 JSON array of ``key_cols``, value = header +
    UTF-8 JSON object of all columns (timestamps as ISO-8601 UTC text, NULLs as null)."""
    opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
            "ignoreNullFields": "false"}
    body = F.to_json(F.struct(*[F.col(c) for c in df.columns]), opts)
    key = F.to_json(F.array(*[F.col(c).cast("string") for c in key_cols]))
    value = F.concat(F.lit(bytearray(frame_header(schema_id))), F.encode(body, "UTF-8"))
    return df.select(F.encode(key, "UTF-8").alias("key"), value.alias("value"))


def read_log(spark: SparkSession, path: str, schema: str, *, stream: bool = False,
             max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a log stored as a folder of segment files, as a table or as a stream.

    As a stream, segments are taken in arrival order; ``max_files_per_trigger`` bounds each
    micro-batch. A broker-backed log uses ``spark.readStream.format("kafka")`` instead,
    where that connector is deployed; the decoding functions here take its ``value``.
    """
    if not stream:
        return spark.read.schema(schema).format(fmt).load(path)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def with_positions(table: DataFrame, name: str = "_position") -> DataFrame:
    """Number the rows of a table read from Parquet files in their order: by file name, then by place in the file."""
    rows = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = rows.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")) - 1)
    place = F.shiftleft(F.col("_number").cast("bigint"), 40) + F.col("_row")
    return rows.join(files, "_file").select(*table.columns, place.alias(name))
