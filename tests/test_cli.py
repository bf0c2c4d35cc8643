"""The command-line runner writes a job's result where it is told."""

from __future__ import annotations

import os

from reelstat.__main__ import available, main
from tests import compare


def test_runs_a_job_and_writes_parquet(spark, scratch):
    assert "films_per_category" in available() and "snapshot_backfill" in available()
    out = os.path.join(scratch, "films_per_category")
    main(["films_per_category", compare.data_dir("sf0.01"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["category_id", "category_name", "num"]
    assert written.count() > 0
