"""Bank user profiles: PII protection of the profile change log, the current profile
table rebuilt from snapshot plus changes, and insert-if-absent seeding.

Only fields tagged PII are encrypted. The tag lives in the schema (field metadata), and
encryption walks the tags, so tagging another field protects it with no code change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.governance import decrypt_tagged, encrypt_tagged, route_dead_letters, tag
from tidemark.sources import read_table
from tidemark.sources.cdc import apply_changes, first_inserts, flatten_envelope

PII = "PII"
SENSITIVE_FIELD = "ssn_or_tax_id"
PROTECTED_COLUMNS = [f"before_{SENSITIVE_FIELD}", f"after_{SENSITIVE_FIELD}"]

# Change order of one profile: log sequence number, then capture time, then log time.
PROFILE_ORDER = ["source.lsn", "ts_ms", "event_time"]

PROFILE_COLUMNS = [
    "user_id", "full_name", "device_id", "home_region", "home_city", "home_state", "home_country",
    "associated_accounts", "credit_cards", "email", "phone_number", "ssn_or_tax_id",
    "date_of_birth", "created_at",
]


def flat_profile_changes(changes: DataFrame) -> DataFrame:
    """The change log with one column per field, PII fields tagged."""
    flat = flatten_envelope(changes, rename={"source_txId": "source_txid"})
    return tag(flat, PROTECTED_COLUMNS, [PII])


def protected_profiles(changes: DataFrame, key: bytes) -> tuple[DataFrame, DataFrame]:
    """Encrypt the PII-tagged fields of every change: ``(protected, dead_letters)``.

    A row whose tagged value is present but did not encrypt goes to the dead letters,
    without its sensitive fields.
    """
    flat = flat_profile_changes(changes)
    marks = [f"_had_{c}" for c in PROTECTED_COLUMNS]
    for c, m in zip(PROTECTED_COLUMNS, marks):
        flat = flat.withColumn(m, F.col(c).isNotNull())
    enc = encrypt_tagged(flat, PII, key)
    failed = F.lit(False)
    for c, m in zip(PROTECTED_COLUMNS, marks):
        failed = failed | (F.col(m) & F.col(c).isNull())
    error = F.when(failed, F.lit("encryption failed"))
    good, bad = route_dead_letters(enc, error, drop_on_error=PROTECTED_COLUMNS)
    return good.drop(*marks), bad.drop(*marks)


def decrypted_profiles(protected: DataFrame, key: bytes) -> DataFrame:
    """The protected log read back with ``key``; another key leaves the PII fields NULL."""
    return decrypt_tagged(protected, PII, key, paths=PROTECTED_COLUMNS)


def _profile_row(image: str) -> list:
    out = []
    for c in PROFILE_COLUMNS:
        v = F.col(f"{image}.{c}")
        if c == "date_of_birth":
            v = F.date_from_unix_date(v)
        elif c == "created_at":
            v = F.try_to_timestamp(v)
        out.append(v.alias(c))
    return out


def current_profiles(changes: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """The current profile per user, applying changes in log-sequence order."""
    last = apply_changes(changes, "user_id", PROFILE_ORDER, snapshot=snapshot)
    return last.select(*_profile_row("after"))


def profile_seed_insert(changes: DataFrame) -> DataFrame:
    """Seed profiles with insert-if-absent semantics: the first insert per user wins."""
    return first_inserts(changes, "user_id", PROFILE_ORDER).select(*_profile_row("after"))


# ---- jobs over a folder of tables ----------------------------------------------------------

def protected_profiles_job(spark: SparkSession, base: str, key: bytes | None = None) -> DataFrame:
    """Protected change log; without a key, one is drawn for this run only."""
    return protected_profiles(read_table(spark, base, "profile_changes"), key or os.urandom(32))[0]


def decrypted_profiles_job(spark: SparkSession, base: str, key: bytes | None = None) -> DataFrame:
    """Protect the change log and read it back with the same key."""
    key = key or os.urandom(32)
    protected, _ = protected_profiles(read_table(spark, base, "profile_changes"), key)
    return decrypted_profiles(protected, key)


def current_profiles_job(spark: SparkSession, base: str) -> DataFrame:
    return current_profiles(read_table(spark, base, "profile_changes"))


def profile_seed_insert_job(spark: SparkSession, base: str) -> DataFrame:
    return profile_seed_insert(read_table(spark, base, "profile_changes"))


# ---- reference SQL (DuckDB) used by the tests -----------------------------------------------

_PROFILE_SELECT = """
  after.user_id AS user_id, after.full_name AS full_name, after.device_id AS device_id,
  after.home_region AS home_region, after.home_city AS home_city, after.home_state AS home_state,
  after.home_country AS home_country, after.associated_accounts AS associated_accounts,
  after.credit_cards AS credit_cards, after.email AS email, after.phone_number AS phone_number,
  after.ssn_or_tax_id AS ssn_or_tax_id, DATE '1970-01-01' + after.date_of_birth AS date_of_birth,
  TRY_CAST(after.created_at AS TIMESTAMPTZ) AS created_at
"""

CURRENT_PROFILES_SQL = """
WITH k AS (
  SELECT *, coalesce(after.user_id, before.user_id) AS k,
    row_number() OVER (PARTITION BY coalesce(after.user_id, before.user_id)
                       ORDER BY source.lsn DESC NULLS LAST, ts_ms DESC NULLS LAST, event_time DESC NULLS LAST) AS rn
  FROM profile_changes
)
SELECT """ + _PROFILE_SELECT + """ FROM k WHERE rn = 1 AND k IS NOT NULL AND op <> 'd'
"""

PROFILE_SEED_INSERT_SQL = """
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY after.user_id
                               ORDER BY source.lsn NULLS FIRST, ts_ms NULLS FIRST, event_time NULLS FIRST) AS rn
  FROM profile_changes WHERE op IN ('r', 'c') AND after.user_id IS NOT NULL
)
SELECT """ + _PROFILE_SELECT + """ FROM k WHERE rn = 1
"""

FLAT_PROFILE_CHANGES_SQL = """
SELECT before IS NOT NULL AS has_before,
  before.user_id AS before_user_id, before.full_name AS before_full_name, before.device_id AS before_device_id,
  before.home_region AS before_home_region, before.home_city AS before_home_city,
  before.home_state AS before_home_state, before.home_country AS before_home_country,
  before.associated_accounts AS before_associated_accounts, before.credit_cards AS before_credit_cards,
  before.email AS before_email, before.phone_number AS before_phone_number,
  before.ssn_or_tax_id AS before_ssn_or_tax_id, before.date_of_birth AS before_date_of_birth,
  before.created_at AS before_created_at,
  after IS NOT NULL AS has_after,
  after.user_id AS after_user_id, after.full_name AS after_full_name, after.device_id AS after_device_id,
  after.home_region AS after_home_region, after.home_city AS after_home_city,
  after.home_state AS after_home_state, after.home_country AS after_home_country,
  after.associated_accounts AS after_associated_accounts, after.credit_cards AS after_credit_cards,
  after.email AS after_email, after.phone_number AS after_phone_number,
  after.ssn_or_tax_id AS after_ssn_or_tax_id, after.date_of_birth AS after_date_of_birth,
  after.created_at AS after_created_at,
  source.version AS source_version, source.connector AS source_connector, source.name AS source_name,
  source.ts_ms AS source_ts_ms, source.snapshot AS source_snapshot, source.db AS source_db,
  source.sequence AS source_sequence, source.schema AS source_schema, source."table" AS source_table,
  source.txId AS source_txid, source.lsn AS source_lsn, source.xmin AS source_xmin,
  transaction IS NOT NULL AS has_transaction, transaction.id AS transaction_id,
  transaction.total_order AS transaction_total_order,
  transaction.data_collection_order AS transaction_data_collection_order,
  op, ts_ms, event_time
FROM profile_changes
"""

DECRYPTED_PROFILES_SQL = FLAT_PROFILE_CHANGES_SQL
