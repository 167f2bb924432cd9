"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

VIEW_TABLES = ("rating_lines", "movie_lines", "user_lines", "text_lines", "pair_lines", "documents")


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in VIEW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (2, str(v)) for v in row)


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in frame.itertuples(index=False, name=None)), key=_key)


def diff(spark_rows: list[tuple], ref_rows: list[tuple], rel: float = 1e-9) -> str | None:
    """None when equal; else a short description of the first differences."""
    if len(spark_rows) != len(ref_rows):
        only_s = set(map(_key, spark_rows)) - set(map(_key, ref_rows))
        only_r = set(map(_key, ref_rows)) - set(map(_key, spark_rows))
        return f"row counts {len(spark_rows)} vs {len(ref_rows)}; only spark {list(only_s)[:3]}; only ref {list(only_r)[:3]}"
    for a, b in zip(spark_rows, ref_rows):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{a} vs {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return f"{a} vs {b}"
            elif x != y and str(x) != str(y):
                return f"{a} vs {b}"
    return None


def compare(df, sql: str, folder: str) -> str | None:
    ref = duckdb_frame(sql, folder)
    got = df.toPandas()
    if list(got.columns) != list(ref.columns):
        return f"columns {list(got.columns)} vs {list(ref.columns)}"
    return diff(rows_of(got), rows_of(ref))
