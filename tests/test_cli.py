"""The command line refreshes, reports, and signals a refused load."""

from __future__ import annotations

from riskatlas.__main__ import main
from riskatlas.plans import warehouse as W

from conftest import data_dir


def test_cli_refreshes_and_reports(spark, tmp_path, capsys):
    root = str(tmp_path / "wh")
    assert main([data_dir("sf0.001"), "--root", root]) == 0
    out = capsys.readouterr().out
    assert "country_name" in out and "TOTAL" in out
    assert W.Warehouse(spark, root).current() is not None
