"""Run reference SQL in DuckDB over a folder of raw tables and compare with a Spark result."""

import glob
import os
from decimal import Decimal

import duckdb


def duckdb_rows(folder: str, sql: str, **tables):
    """Run ``sql`` over the folder's tables and any further Arrow ``tables``."""
    con = duckdb.connect()
    for name, table in tables.items():
        con.register(name, table)
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _normal(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def canonical(records):
    """Rows as a sorted list of tuples with floats rounded and decimals normalised."""
    as_tuples = [tuple(_normal(v) for v in r) for r in records]
    return sorted(as_tuples, key=lambda r: tuple((v is not None, str(v)) for v in r))
