"""The command-line entry points run a named job, and keep tables up to date from a feed."""

import os

import pytest
from quotewise.__main__ import main
from quotewise.sources import tables


def test_cli_writes_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "volumes")
    main(["rollup_jobs.trade_volumes", os.path.join(data_root, "sf0.01"),
          "--param", "n_hours=12", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["symbol", "total_trade_volume"] and written.count() > 0
