"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

from marketlens.__main__ import jobs, main


def test_cli_writes_job_output(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "sku_units")
    main(["sku_units", sf0001, out])
    assert spark.read.parquet(out).count() == jobs()["sku_units"](spark, sf0001).count()
    parted = os.path.join(scratch_dir, "deal_report")
    main(["deal_report", sf0001, parted, "--partition-by", "channel"])
    assert sorted(os.listdir(parted))[:3] == ["channel=TB", "channel=TC", "channel=all"]
