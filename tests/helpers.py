"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["tweet_feed", "reply_feed", "sentiment_labels", "index_export", "opinion_lexicon", "stop_words", "panel_catalog"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return str(Path(data_root()) / scale)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return pd.DataFrame.from_records(cursor.fetchall(), columns=columns, coerce_float=False)


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return int(ts.tz_convert("UTC").value // 1000)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (float, np.floating)):
        return round(float(value), digits) + 0.0
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    return value


def normalized_rows(frame: pd.DataFrame, digits: int = 6) -> list[tuple]:
    rows = [tuple(_norm(v, digits) for v in row) for row in frame.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def spark_frame(df) -> pd.DataFrame:
    return pd.DataFrame.from_records([tuple(r) for r in df.collect()], columns=df.columns, coerce_float=False)


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 6) -> None:
    left = spark_frame(spark_df)
    right = duckdb_frame(sql, folder)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    lrows, rrows = normalized_rows(left, digits), normalized_rows(right, digits)
    if lrows != rrows:
        lset, rset = pd.Series(lrows).value_counts(), pd.Series(rrows).value_counts()
        only_spark = [r for r in lset.index if lset[r] != rset.get(r, 0)][:5]
        only_duck = [r for r in rset.index if rset[r] != lset.get(r, 0)][:5]
        raise AssertionError(f"{len(lrows)} vs {len(rrows)} rows; spark-only {only_spark}; duckdb-only {only_duck}")
