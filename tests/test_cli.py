"""The command line runs a report and writes it."""

from __future__ import annotations

import os

from surtidor.__main__ import main


def test_report_to_parquet(spark, data_dir, scratch):
    out = os.path.join(scratch, "ranks")
    assert main(["report", "rank_prices_province", "--tables", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
