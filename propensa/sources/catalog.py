"""Opening the seven named sources.

Each source is read from any Spark-readable location, checked against its declared schema and
registered as a temporary view under its own name, so later SQL can refer to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensa.config import LEDGER_NAMES, LOADED_AT, SOURCE_NAMES, SOURCE_SCHEMAS
from propensa.functions import nan_to_null
from propensa.sources.text import open_text


class SourceError(ValueError):
    """A source is missing or does not have the declared columns and types."""


#: A path, or a format and a path.
Location = str | tuple[str, str]


def open_location(spark: SparkSession, location: Location, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """The table at a location. ``schema`` gives the types of formats that don't keep them (CSV, JSON)."""
    fmt, path = (fmt, location) if isinstance(location, str) else location
    if schema is not None and fmt in ("csv", "json"):
        return open_text(spark, path, fmt, schema)
    return spark.read.format(fmt).load(path)


# Physical types that can hold each declared type without loss.
_HOLDS = {
    T.LongType: (T.LongType,),
    T.DoubleType: (T.DoubleType,),
    T.StringType: (T.StringType,),
}
_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


def source_locations(
    root: str | Mapping[str, Location], names: Iterable[str] = SOURCE_NAMES, ext: str = "parquet"
) -> dict[str, Location]:
    """Default layout: one ``<name>.<ext>`` per source under ``root``. A mapping is taken as it is."""
    if isinstance(root, Mapping):
        return dict(root)
    root = root.rstrip("/")
    return {name: f"{root}/{name}.{ext}" for name in names}


def check_schema(name: str, df: DataFrame) -> None:
    """Fail, naming the source, if a declared column is absent or of a type that cannot hold
    the declared one. Extra columns are allowed."""
    declared = SOURCE_SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    for fld in declared.fields:
        if fld.name not in actual:
            raise SourceError(f"source {name!r} lacks required column {fld.name!r}")
        ok = _HOLDS[type(fld.dataType)]
        if not isinstance(actual[fld.name], ok):
            raise SourceError(
                f"source {name!r}: column {fld.name!r} has type {actual[fld.name].simpleString()}, "
                f"which cannot hold {fld.dataType.simpleString()}"
            )
    if LOADED_AT in actual and not isinstance(actual[LOADED_AT], _TIMESTAMPS):
        raise SourceError(f"source {name!r}: column {LOADED_AT!r} must be a timestamp")


def conform(name: str, df: DataFrame) -> DataFrame:
    """Keep the declared columns (plus the landing time when present); NaN money becomes NULL."""
    declared = SOURCE_SCHEMAS[name]
    cols = []
    for fld in declared.fields:
        c = F.col(fld.name)
        if isinstance(fld.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.cast(fld.dataType).alias(fld.name))
    if LOADED_AT in df.columns:
        cols.append(F.col(LOADED_AT))
    return df.select(*cols)


def read_source(spark: SparkSession, name: str, location: Location, fmt: str = "parquet") -> DataFrame:
    try:
        schema = SOURCE_SCHEMAS[name]
        if name in LEDGER_NAMES:
            schema = T.StructType([*schema.fields, T.StructField(LOADED_AT, T.TimestampType())])
        df = open_location(spark, location, fmt, schema)
    except AnalysisException as exc:
        raise SourceError(f"source {name!r} is missing or unreadable at {location}") from exc
    check_schema(name, df)
    return conform(name, df)


def load_sources(
    spark: SparkSession,
    locations: Mapping[str, Location],
    names: Iterable[str] = SOURCE_NAMES,
    fmt: str = "parquet",
    register: bool = True,
) -> dict[str, DataFrame]:
    """Open, check and register the named sources. Every name must have a location."""
    names = list(names)
    missing = [n for n in names if n not in locations]
    if missing:
        raise SourceError(f"missing source(s): {', '.join(missing)}")
    frames = {n: read_source(spark, n, locations[n], fmt) for n in names}
    if register:
        for n, df in frames.items():
            df.createOrReplaceTempView(n)
    return frames


def source_row_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source with every row counted, NULLs and repeats included."""
    parts = [
        df.select(F.lit(1).alias("_one"))
        .agg(F.count(F.lit(1)).alias("filas"))
        .select(F.lit(name).alias("fuente"), "filas")
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)
