"""The jobs that SQL can state, against DuckDB over the same tables."""

from pathlib import Path

import duckdb

from hostpulse.llm import exact


def test_exact_duplicates(spark, medium_dir):
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{medium_dir}/documents.parquet'")
    expect = duckdb.sql(Path(exact.__file__).with_name("exact_duplicates.sql").read_text()).fetchall()
    assert sorted(map(tuple, exact.document_exact_duplicates(spark, medium_dir).collect())) == sorted(expect)
