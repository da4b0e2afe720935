from tidemark import cli


def test_every_job_is_listed():
    jobs = cli.available_jobs()
    assert {"account_ledger", "trades_as_of", "station_surges", "co_purchase_counts"} <= set(jobs)


def test_runs_a_job_into_a_new_folder(spark, sf0001, scratch_dir, capsys):
    out = f"{scratch_dir}/ledger"
    assert cli.main(["account_ledger", "--tables", sf0001, "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == cli.available_jobs()["account_ledger"](spark, sf0001).count()
    assert cli.main(["--list"], spark=spark) == 0
    assert "account_ledger" in capsys.readouterr().out
