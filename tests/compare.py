"""Comparing a Spark result with a DuckDB statement over the same extract."""

from __future__ import annotations

import duckdb

from auditlens.sources.schemas import SCHEMAS


def duckdb_over(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SCHEMAS:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    return con


def _norm(row) -> tuple:
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def assert_same_rows(df, con, sql: str) -> None:
    got = sorted(repr(_norm(r)) for r in df.collect())
    ref = con.sql(sql)
    assert df.columns == list(ref.columns)
    want = sorted(repr(_norm(r)) for r in ref.fetchall())
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = sorted(want_set - got_set)[:5]
        extra = sorted(got_set - want_set)[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; missing {missing} extra {extra}")
