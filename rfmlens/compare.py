"""Compare a Spark result with a DuckDB query over the same Parquet tables.

Used by the test suite to confirm that a
job returns what its reference SQL states, as a multiset of rows.
"""

from __future__ import annotations

import glob
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame


def duckdb_views(tables_dir: str):
    """A DuckDB connection with one view per ``<name>.parquet`` in ``tables_dir``."""
    import duckdb

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", Decimal(v))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, (datetime, date)):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("z", None)
    return ("s", str(v))


def normalised_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_df: DataFrame, con, sql: str, limit: int = 5) -> tuple[int, int, list, list]:
    """(spark rows, sql rows, rows only in spark, rows only in sql) with columns matched by position."""
    got = normalised_rows(tuple(r) for r in spark_df.collect())
    want = normalised_rows(con.sql(sql).fetchall())
    only_got = list((got - want).elements())[:limit]
    only_want = list((want - got).elements())[:limit]
    return sum(got.values()), sum(want.values()), only_got, only_want
