"""The command line lists the jobs and writes a job's result to its named output."""

from fixtures import payments_frame
from tidemark.cli import JOBS, main


def test_every_job_has_a_docstring():
    assert all((job.__doc__ or "").strip() for job, _ in JOBS.values())


def test_run_writes_the_named_output(spark, data_root, tmp_path):
    from tidemark.cli import run_job

    run_job(spark, "account_balances", f"{data_root}/sf0.001", str(tmp_path))
    out = spark.read.parquet(str(tmp_path / "sum-transactions-per-account"))
    assert out.columns == ["accountId", "surname", "lastname", "street", "city", "balance"]
    run_job(spark, "routed_payments", f"{data_root}/sf0.001", str(tmp_path))
    routed = spark.read.parquet(str(tmp_path / "routed-transactions"))
    assert {r["route"] for r in routed.select("route").distinct().collect()} == {"debit", "credit", "undefined"}
    assert routed.count() == spark.read.parquet(f"{data_root}/sf0.001/payments.parquet") \
        .where("NOT deleted").dropDuplicates(["partition_id", "log_offset"]).count()


def test_outputs_append_quarantine_and_report(spark, data_root, tmp_path, capsys):
    from tidemark.cli import run_job

    logs = f"{data_root}/sf0.001"
    for _ in range(2):
        run_job(spark, "rounded_payments", logs, str(tmp_path))
    rounded = spark.read.parquet(str(tmp_path / "rounded-transactions"))
    assert rounded.count() == 2 * rounded.select("partition_id", "log_offset").distinct().count()
    run_job(spark, "decode_demo_messages", logs, str(tmp_path))
    decoded = spark.read.parquet(str(tmp_path / "decoded-messages"))
    assert decoded.where("(outcome = 'quarantine') = (status = 'ok')").isEmpty()
    assert not decoded.where("outcome = 'quarantine' AND body IS NOT NULL").isEmpty()
    run_job(spark, "tap_payment_metrics", logs, str(tmp_path))
    rows = spark.read.parquet(f"{logs}/payments.parquet").count()
    assert f"'rows': {rows}" in capsys.readouterr().out


def test_the_same_command_resumes_a_stream(spark, tmp_path):
    """Made-up payments; the second run finds one new message and a late copy of an old one."""
    logs, work, out = (str(tmp_path / name) for name in ("logs", "work", "out"))
    command = ["run", "stream_account_totals", "--logs", logs, "--work", work, "--out", out]
    totals = []
    for rows in ([("p", "1", "Debit", 10.0, 0), ("q", "1", "Debit", 5.0, 1)],
                 [("p", "1", "Debit", 10.0, 0), ("r", "1", "Debit", 1.5, 1, False, 0, 2)]):
        payments_frame(spark, rows).write.mode("append").parquet(f"{logs}/payments.parquet")
        assert main(command) == 0
        latest = max((tmp_path / "out" / "stream_account_totals").iterdir())
        totals.append([tuple(r) for r in spark.read.parquet(str(latest)).collect()])
    assert totals == [[("1", 15.0)], [("1", 16.5)]]


def test_list(capsys):
    assert main(["list"]) == 0
    assert "account_balances" in capsys.readouterr().out
