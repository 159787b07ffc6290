"""Order-free comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"create view {name[:-8]} as select * from read_parquet('{folder}/{name}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    cols = df.columns
    return cols, sorted((tuple(_cell(r[c]) for c in cols) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_cell(v) for v in row) for row in cur.fetchall()), key=_key)


def assert_same(df, con, sql):
    c1, a = spark_rows(df)
    c2, b = duck_rows(con, sql)
    assert c1 == c2, f"columns differ: {c1} vs {c2}"
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[0]}"
