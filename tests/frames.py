"""Comparison of a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

def data_dir(name: str) -> str:
    """A scale folder (sf0.01, odd, ...) under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


TABLES = [
    "gift_records", "payments", "projects", "donor_accounts", "email_events", "site_sessions",
    "tracking_users", "subscriptions", "recurring_charges", "share_actions", "zip_census", "big_event_days",
    "donations", "payment_origins", "donor_credits", "essentials_lists",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp,)) or type(v).__name__ in ("date", "datetime"):
        text = str(v)[:19]
        return text[:10] if text.endswith(" 00:00:00") else text
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, str) and isinstance(b, str) and len(a) >= 10 and a[4:5] == "-" and b[4:5] == "-":
        return a.replace("T", " ").rstrip(" 0:") == b.replace("T", " ").rstrip(" 0:") or a[:10] == b[:10] and a[10:].strip(" 0:") == b[10:].strip(" 0:")
    try:
        from decimal import Decimal
        if isinstance(a, Decimal) or isinstance(b, Decimal):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    except Exception:
        pass
    return a == b


def compare(spark_df, sql: str, con, keys: list[str] | None, rel: float = 1e-7, abs_: float = 1e-7) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result (empty when equal)."""
    left = spark_df.toPandas()
    right = con.execute(sql).df()
    problems = []
    if list(left.columns) != list(right.columns):
        problems.append(f"columns differ: {list(left.columns)} vs {list(right.columns)}")
        common = [c for c in left.columns if c in right.columns]
        left, right = left[common], right[common]
    if len(left) != len(right):
        problems.append(f"row count {len(left)} vs {len(right)}")
    keys = keys or list(left.columns)

    def keyed(df):
        out = {}
        for row in df.itertuples(index=False):
            d = row._asdict() if hasattr(row, "_asdict") else dict(zip(df.columns, row))
            k = tuple(_norm(d[c]) for c in keys)
            out.setdefault(k, []).append(d)
        return out

    lk, rk = keyed(left.rename(columns=str)), keyed(right.rename(columns=str))
    only_l = [k for k in lk if k not in rk]
    only_r = [k for k in rk if k not in lk]
    if only_l:
        problems.append(f"{len(only_l)} keys only in Spark, e.g. {only_l[:3]}")
    if only_r:
        problems.append(f"{len(only_r)} keys only in SQL, e.g. {only_r[:3]}")
    bad: dict[str, list] = {}
    for k, rows in lk.items():
        if k not in rk:
            continue
        a, b = rows[0], rk[k][0]
        for col in left.columns:
            if not _same(a[col], b[col], rel, abs_):
                bad.setdefault(col, []).append((k, a[col], b[col]))
    for col, items in bad.items():
        problems.append(f"{col}: {len(items)} differing rows, first {items[0]}")
    return problems
