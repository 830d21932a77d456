"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import numpy as np

TABLE_NAMES = (
    "schedule", "schedule_files", "odds_quotes", "model_probs", "run_manifests", "pick_log", "slate_requests", "side_quotes", "game_results",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return float(f"{f:.12g}") + 0.0
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(x) for x in row) for row in df.collect())


def assert_matches_sql(df, sql: str, tables_dir: str, name: str = "") -> None:
    """Equal multisets of rows; NULL and NaN are kept apart, doubles compared to 12 digits."""
    columns, got = spark_rows(df)
    result = duck(tables_dir).execute(sql)
    expected_columns = [d[0] for d in result.description]
    assert expected_columns == columns, f"{name}: columns {columns} != {expected_columns}"
    want = Counter(tuple(_norm(x) for x in row) for row in result.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )
