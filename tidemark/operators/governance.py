"""Data quality and governance: rule validation, field tags, field-level encryption and
dead-letter routing.

Encryption uses Spark's built-in AES-GCM (``aes_encrypt``) with a random IV per value, so
equal plaintexts give different ciphertexts. Ciphertext is stored as base64 text.
Decrypting with another key gives NULL (``try_aes_decrypt``), never an error.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAGS_KEY = "tags"


def validate(df: DataFrame, rules: Sequence[tuple[str, Column]],
             failed_col: str = "failed_rules") -> tuple[DataFrame, DataFrame]:
    """Split rows by rules: ``rules`` are ``(name, violated_condition)`` in reporting order.

    Returns ``(good, bad)``: good rows unchanged, bad rows with ``failed_col`` listing the
    names of every rule they break, in rule order.
    """
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    marked = df.withColumn(failed_col, failed)
    good = marked.where(F.size(failed_col) == 0).drop(failed_col)
    bad = marked.where(F.size(failed_col) > 0)
    return good, bad


def mark_repeated(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: whether another row has the same ``keys``. NULLs equal nothing, as in a database's UNIQUE rule.

    Keys are counted first, so only repeated ones are joined and no key's rows are sorted together.
    """
    known = functools.reduce(Column.__and__, (F.col(k).isNotNull() for k in keys))
    repeated = rows.where(known).groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1").select(*keys, F.lit(True).alias(name))
    return rows.join(repeated, list(keys), "left").select(*rows.columns, F.coalesce(name, F.lit(False)).alias(name))


def mark_orphans(rows: DataFrame, parents: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether a row's key, the columns of ``parents``, is missing there."""
    keys = parents.columns
    found = parents.distinct().withColumn(name, F.lit(False))
    return rows.join(found, keys, "left").select(*rows.columns, F.coalesce(name, F.lit(True)).alias(name))


def tag(df: DataFrame, columns: Sequence[str], tags: Sequence[str]) -> DataFrame:
    """Attach ``tags`` (for example ``PII``) to top-level columns as field metadata."""
    out = df
    for c in columns:
        meta = dict(df.schema[c].metadata)
        meta[TAGS_KEY] = sorted(set(meta.get(TAGS_KEY, [])) | set(tags))
        out = out.withMetadata(c, meta)
    return out


def tag_nested(schema: T.StructType, paths: Sequence[str], tags: Sequence[str]) -> T.StructType:
    """A copy of ``schema`` with ``tags`` on the fields at dotted ``paths`` (nested included)."""
    def walk(st: T.StructType, prefix: str) -> T.StructType:
        fields = []
        for f in st.fields:
            path = f"{prefix}{f.name}"
            dt = walk(f.dataType, path + ".") if isinstance(f.dataType, T.StructType) else f.dataType
            meta = dict(f.metadata)
            if path in paths:
                meta[TAGS_KEY] = sorted(set(meta.get(TAGS_KEY, [])) | set(tags))
            fields.append(T.StructField(f.name, dt, f.nullable, meta))
        return T.StructType(fields)
    return walk(schema, "")


def tagged_paths(schema: T.StructType, tag_name: str) -> list[str]:
    """Dotted paths of every field carrying ``tag_name``, nested fields included."""
    out = []

    def walk(st: T.StructType, prefix: str):
        for f in st.fields:
            path = f"{prefix}{f.name}"
            if tag_name in f.metadata.get(TAGS_KEY, []):
                out.append(path)
            if isinstance(f.dataType, T.StructType):
                walk(f.dataType, path + ".")
    walk(schema, "")
    return out


def _encrypt(c: Column, key: Column) -> Column:
    return F.base64(F.aes_encrypt(c.cast("string"), key, F.lit("GCM")))


def _decrypt(c: Column, key: Column) -> Column:
    return F.try_aes_decrypt(F.unbase64(c), key, F.lit("GCM")).cast("string")


def _apply_at(df: DataFrame, path: str, fn) -> DataFrame:
    parts = path.split(".")
    if len(parts) == 1:
        meta = df.schema[path].metadata
        return df.withColumn(path, fn(F.col(path))).withMetadata(path, meta)
    top, rest = parts[0], ".".join(parts[1:])
    parent = F.col(top)
    changed = parent.withField(rest, fn(F.col(path)))
    return df.withColumn(top, F.when(parent.isNull(), parent).otherwise(changed))


def _key(key: bytes) -> Column:
    if len(key) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes long")
    return F.lit(bytearray(key))


def encrypt_tagged(df: DataFrame, tag_name: str, key: bytes) -> DataFrame:
    """Encrypt every field tagged ``tag_name``, nested ones included; NULL stays NULL."""
    k = _key(key)
    out = df
    for path in tagged_paths(df.schema, tag_name):
        out = _apply_at(out, path, lambda c: _encrypt(c, k))
    # Rebuilding a struct drops its fields' metadata; restore the tags from the input.
    return out.to(df.schema)


def decrypt_tagged(df: DataFrame, tag_name: str, key: bytes, paths: Sequence[str] | None = None) -> DataFrame:
    """Decrypt fields tagged ``tag_name`` (or the given ``paths``); a wrong key gives NULL."""
    k = _key(key)
    out = df
    for path in (paths if paths is not None else tagged_paths(df.schema, tag_name)):
        out = _apply_at(out, path, lambda c: _decrypt(c, k))
    return out.to(df.schema)


def route_dead_letters(df: DataFrame, error: Column, drop_on_error: Sequence[str] = (),
                       error_col: str = "error") -> tuple[DataFrame, DataFrame]:
    """Split rows on a failure condition: ``(good, dead_letters)``.

    ``error`` is a text column, NULL when the row is fine. Dead letters keep every column
    except ``drop_on_error`` (sensitive fields never reach the dead-letter output).
    """
    marked = df.withColumn(error_col, error)
    good = marked.where(F.col(error_col).isNull()).drop(error_col)
    bad = marked.where(F.col(error_col).isNotNull()).drop(*drop_on_error)
    return good, bad
