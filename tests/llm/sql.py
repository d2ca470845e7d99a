"""Compare a query result against its reference SQL, run in DuckDB."""

import duckdb

from tests.support import SQL_TYPES, assert_same_rows


def assert_equals_sql(result_df, sql, corpus_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert result_df.dtypes == [
            (name, SQL_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(result_df, expected.fetchall())
