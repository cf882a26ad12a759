"""The command line lists reports and writes one as Parquet."""

from __future__ import annotations

from tillroll.__main__ import main, report_names


def test_list_names_every_report(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == report_names()
    assert "ingredient_lists" in listed and "store_for" not in listed


def test_writes_a_report(spark, data_dir, tmp_path):
    out = str(tmp_path / "by_hour")
    assert main(["by_hour", "--input", f"{data_dir}/sf0.001", "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["order_hour", "count_pizza"]
    assert written.count() == 24
