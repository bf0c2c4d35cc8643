"""The declared schemas match the stored tables, column for column."""

from __future__ import annotations

import pytest

from reelstat.sources.tables import TABLE_DDL, schema_of, table_path
from tests import compare


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TABLE_DDL))
def test_declared_schema_matches_the_files(spark, scale, name):
    stored = spark.read.parquet(table_path(compare.data_dir(scale), name)).schema
    declared = schema_of(name)
    assert [(f.name, f.dataType) for f in stored.fields] == [(f.name, f.dataType) for f in declared.fields]
    assert all(f.nullable for f in declared.fields)
