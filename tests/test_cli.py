"""The command line runs a job and writes its result."""

import os
import tempfile

from candlewick.__main__ import main


def test_cli_writes_a_job_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "prices")
    main(["plans.rollup_jobs:hourly_prices", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0
    out2 = os.path.join(tempfile.mkdtemp(prefix="cli-"), "lookback")
    main(["plans.rollup_jobs:lookback_filter", sf0001, "--out", out2, "--as-of", "2025-05-20 00:05:00"])
    assert spark.read.parquet(out2).count() > 0
