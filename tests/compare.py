"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def register_tables(con: duckdb.DuckDBPyConnection, folder: str, names: list[str]) -> None:
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        return ("n", Decimal(v))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("o", v)


def _close(a, b, rel=1e-9) -> bool:
    if a[0] == "f" or b[0] == "f":
        if a[0] not in ("f", "n") or b[0] not in ("f", "n"):
            return False
        x, y = float(a[1]), float(b[1])
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def _key_value(t, v):
    if t == "f":
        return f"{v:.6g}"
    if t == "n":
        return str(v.normalize())
    if t == "l":
        return str([_key_value(a, b) for a, b in v])
    return str(v)


def _key(row):
    return tuple((t if t != "f" else "n", _key_value(t, v)) for t, v in row)


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Whether two row lists hold the same multiset of rows (floats within 1e-9)."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} != {len(right)}"
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"first difference: {x} != {y}"
    return True, ""
