"""The command line runs named queries and the batch jobs."""

from strata.__main__ import main


def test_query_to_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "rates")
    assert main(["--local", "query", "rate_series", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_refresh(spark, data_root, tmp_path, capsys):
    assert main(["--local", "refresh", f"{data_root}/sf0.001", str(tmp_path / "run")]) == 0
    printed = capsys.readouterr().out
    assert "unemployment" in printed and "employment" in printed
