"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Both sides are reduced to sorted lists of plain, comparable values: times as UTC ISO
text, floats rounded, bytes as hex, maps as sorted pairs, arrays and structs as lists.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int, local: bool = False):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, dt.datetime):
        # Spark hands timestamps to Python as naive local times; DuckDB's naive times are UTC.
        if value.tzinfo is not None or local:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(timespec="microseconds")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits) + 0.0
    if isinstance(value, int):
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dict):
        if set(value.keys()) == {"key", "value"} and isinstance(value["key"], list):
            value = dict(zip(value["key"], value["value"]))
        return ("map", tuple(sorted((repr(_norm(k, digits, local)), repr(_norm(v, digits, local)))
                                    for k, v in value.items())))
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits, local) for v in value)
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(_norm(v, digits, local) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def rows_of_spark(df, digits: int = 6):
    cols = df.columns
    rows = [tuple(_norm(r[c], digits, local=True) for c in cols) for r in df.collect()]
    return cols, sorted(rows, key=_key)


def rows_of_duckdb(con, sql: str, digits: int = 6):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = [tuple(_norm(v, digits) for v in r) for r in rel.fetchall()]
    return cols, sorted(rows, key=_key)


def compare(df, con, sql: str, digits: int = 6) -> tuple[bool, str]:
    """True when the Spark result and the statement give the same columns and rows."""
    scols, srows = rows_of_spark(df, digits)
    dcols, drows = rows_of_duckdb(con, sql, digits)
    if scols != dcols:
        return False, f"columns differ: spark={scols} duckdb={dcols}"
    if srows == drows:
        return True, f"{len(srows)} rows match"
    sset, dset = {}, {}
    for r in srows:
        sset[r] = sset.get(r, 0) + 1
    for r in drows:
        dset[r] = dset.get(r, 0) + 1
    only_s = [r for r in sset if sset[r] != dset.get(r, 0)][:5]
    only_d = [r for r in dset if dset[r] != sset.get(r, 0)][:5]
    return False, (f"spark {len(srows)} rows, duckdb {len(drows)} rows; "
                   f"spark-only {only_s}; duckdb-only {only_d}")
