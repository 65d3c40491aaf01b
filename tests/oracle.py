"""Comparing a Spark result with reference SQL run by DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _norm(v):
    if isinstance(v, str) and v[:1] == "{" and v[-1:] == "}":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df: DataFrame, drop: tuple[str, ...] = ()) -> tuple[list[str], list[tuple]]:
    cols = [c for c in df.columns if c not in drop]
    sel = []
    for f in df.schema.fields:
        if f.name in drop:
            continue
        if isinstance(f.dataType, T.VariantType):
            sel.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            sel.append(F.col(f.name))
    rows = [tuple(_norm(v) for v in r) for r in df.select(*sel).collect()]
    return cols, sorted(rows, key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    return cols, sorted(rows, key=_key)


def assert_same(df: DataFrame, con, sql: str, drop: tuple[str, ...] = ()) -> int:
    scols, srows = spark_rows(df, drop)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    if srows != drows:
        in_s, in_d = set(srows), set(drows)
        only_s = [r for r in srows if r not in in_d][:5]
        only_d = [r for r in drows if r not in in_s][:5]
        raise AssertionError(f"rows differ; spark only {only_s}; duckdb only {only_d}")
    return len(srows)
