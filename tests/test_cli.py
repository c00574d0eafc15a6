"""The command-line runner finds jobs by name and writes their result."""

from __future__ import annotations

import os

import pytest

from tablekit.__main__ import job_names, main


def test_writes_result(spark, sf_tiny, scratch):
    out = os.path.join(scratch, "steady")
    assert main(["steady_sellers", sf_tiny, "--out", out], spark=spark) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["product", "item", "total_sold", "unit_price", "total_value"]
    with pytest.raises(Exception):
        main(["steady_sellers", sf_tiny, "--out", out], spark=spark)


def test_unknown_job(spark, sf_tiny):
    with pytest.raises(SystemExit):
        main(["no_such_job", sf_tiny], spark=spark)


def test_list_prints_names(capsys):
    assert main(["--list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == job_names()
