"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    out = [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def assert_same(spark_df, sql: str, data_dir: str, tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    a, b = rows_of(got, cols), rows_of(want, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, rb)
                assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (ra, rb)
            else:
                assert x == y, (ra, rb)


def same_rows(a, b) -> bool:
    """Multiset equality of two DataFrames' rows (nulls allowed, order ignored)."""
    from collections import Counter
    return Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())
