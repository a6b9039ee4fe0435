"""Comparing Spark jobs with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

TABLES = (
    "clientes",
    "estimador_ing",
    "aho_cte",
    "bolsillos",
    "fiducuenta",
    "inv_virtual_cdt",
    "invesbot",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _mapper(t: pa.DataType):
    if pa.types.is_integer(t):
        return pd.Int64Dtype()
    if pa.types.is_boolean(t):
        return pd.BooleanDtype()
    return None


def to_pandas(table: pa.Table) -> pd.DataFrame:
    return table.to_pandas(types_mapper=_mapper)


def spark_frame(df) -> pd.DataFrame:
    return to_pandas(df.toArrow())


def duck_frame(con, sql: str) -> pd.DataFrame:
    return to_pandas(con.sql(sql).to_arrow_table())


def assert_same(left: pd.DataFrame, right: pd.DataFrame, keys=None, rtol=1e-9, atol=1e-9, ordered=False):
    """Row-for-row equality up to float tolerance; rows sorted by ``keys`` unless ``ordered``."""
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    if not ordered:
        keys = list(keys or left.columns)
        left = left.sort_values(keys, na_position="last", kind="mergesort").reset_index(drop=True)
        right = right.sort_values(keys, na_position="last", kind="mergesort").reset_index(drop=True)
    for c in left.columns:
        a, b = left[c], right[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            av = a.astype("float64").to_numpy()
            bv = b.astype("float64").to_numpy()
            ok = np.isclose(av, bv, rtol=rtol, atol=atol, equal_nan=True)
            bad = np.where(~ok)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first {av[bad[0]]} vs {bv[bad[0]]}"
        else:
            for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
                xn = x is None or x is pd.NA or (isinstance(x, float) and math.isnan(x))
                yn = y is None or y is pd.NA or (isinstance(y, float) and math.isnan(y))
                assert (xn and yn) or (not xn and not yn and x == y), f"column {c} row {i}: {x!r} vs {y!r}"
