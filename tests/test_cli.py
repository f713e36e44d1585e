from quarry import __main__ as cli
from quarry.jobs import JOBS


def test_list(capsys):
    cli.main(["--list"])
    names = capsys.readouterr().out.split()
    assert "contention_summary" in names and len(names) == len(JOBS)


def test_run_job(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    cli.main(["top_packages", "--tables", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_run_job_with_options(spark, sf001, tmp_path):
    out = str(tmp_path / "other")
    cli.main(["contention_summary", "--tables", sf001, "--out", out, "--set", "subsystem=DB2A",
              "--set", "start=2026-06-01 00:00:00", "--set", "end=2026-12-31 23:59:59"])
    rows = spark.read.parquet(out).select("subsystem_id").distinct().collect()
    assert [r.subsystem_id for r in rows] == ["DB2A"]
