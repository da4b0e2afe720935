import os

import pytest
from pyspark.sql import functions as F
from tidemark.plans import profiles as PR
from tidemark.sources import read_table


def test_protected_log_hides_plaintext_and_wrong_key_gives_null(spark, sf0001):
    key, other = os.urandom(32), os.urandom(32)
    changes = read_table(spark, sf0001, "profile_changes")
    protected, dead = PR.protected_profiles(changes, key)
    plain = {r[0] for r in changes.select("after.ssn_or_tax_id").collect() if r[0]}
    enc = {r[0] for r in protected.select("after_ssn_or_tax_id").collect() if r[0]}
    assert plain and not (plain & enc)
    assert dead.count() == 0 and protected.count() == changes.count()
    assert "PII" in protected.schema["after_ssn_or_tax_id"].metadata["tags"]
    wrong = PR.decrypted_profiles(protected, other)
    assert wrong.where(F.col("after_ssn_or_tax_id").isNotNull()).count() == 0
    assert wrong.where(F.col("after_user_id").isNotNull()).count() > 0


def test_nested_tag_encrypts_inside_structs(spark, sf0001):
    from tidemark.operators.governance import decrypt_tagged, encrypt_tagged, tag_nested
    key = os.urandom(16)
    raw = read_table(spark, sf0001, "profile_changes")
    tagged = raw.to(tag_nested(raw.schema, ["before.ssn_or_tax_id", "after.ssn_or_tax_id"], ["PII"]))
    enc = encrypt_tagged(tagged, "PII", key)
    plain = {r[0] for r in raw.select("after.ssn_or_tax_id").collect() if r[0]}
    assert not plain & {r[0] for r in enc.select("after.ssn_or_tax_id").collect() if r[0]}
    assert enc.where(F.col("after").isNull()).count() == raw.where(F.col("after").isNull()).count()
    back = decrypt_tagged(enc, "PII", key)
    assert {r[0] for r in back.select("after.ssn_or_tax_id").collect() if r[0]} == plain
    assert back.select("after.full_name").exceptAll(raw.select("after.full_name")).count() == 0


def test_checkpoint_folder_under_shared_root(spark):
    from tidemark.session import checkpoint_root
    from tidemark.streaming.runtime import checkpoint_for
    assert checkpoint_for(spark, "ledger").startswith(checkpoint_root(spark))
