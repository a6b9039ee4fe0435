"""Headed comma-separated text in and out, for dashboards and hand-offs, and JSON lines in.

Files are RFC 4180 style: double quotes around fields that need them and doubled quotes inside,
so text with commas, quotes or line breaks survives a round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows per exported file. Fields may hold line breaks, so a file can't be split among readers.
ROWS_PER_FILE = 1_000_000
#: Stands for an empty field while reading. It is no character, so no text holds it.
NO_VALUE = "\uffff"
#: Keeps microseconds, which the default would cut.
TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

DEFAULT_NULL_TOKENS = ("None", "NA", "N/A", "")

# Text is kept exactly as stored: Spark's writer would otherwise trim surrounding white space.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV at ``path``, replacing what was there.

    ``single_file`` gathers the rows into one file; use it only for small, bounded tables such
    as reports and top-k lists. NULL is written as an empty field, empty text as two quotes.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampFormat", TIMESTAMPS)
        .option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE)
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """Read headed CSV with a declared schema; text fields equal to a NULL token become NULL.

    A missing path is an error. Numbers are parsed straight into their declared types, so 64-bit
    ids never pass through a double.
    """
    try:
        raw = (
            spark.read.options(**_CSV_OPTIONS)
            .option("mode", "FAILFAST")
            .schema(schema)
            .csv(path)
        )
        raw.schema  # resolve the path now, so a missing file fails here
    except AnalysisException as exc:
        raise FileNotFoundError(f"no CSV at {path}") from exc
    tokens = list(null_tokens)
    cols = []
    for fld in schema.fields:
        c = F.col(fld.name)
        if isinstance(fld.dataType, T.StringType) and tokens:
            c = F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(fld.name))
    return raw.select(*cols)


def typed_by_name(names: Sequence[str], schema: T.StructType) -> T.StructType:
    """The given columns in their order, with the types that ``schema`` declares for them; others are text."""
    types = {fld.name: fld.dataType for fld in schema.fields}
    return T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in names])


def open_text(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Headed CSV (``csv``) or JSON lines (``json``) with the declared types, every value as it was written.

    CSV columns are found by their names in the header. An empty field is NULL and a quoted empty one
    is empty text. JSON has no header, so a field that no line has is a column of NULLs. A value that
    its type can't hold fails the read.
    """
    reader = spark.read.option("mode", "FAILFAST")
    if fmt == "json":
        return reader.schema(schema).json(path)
    reader = reader.options(**_CSV_OPTIONS).option("nullValue", NO_VALUE).option("emptyValue", "")
    return reader.schema(typed_by_name(reader.csv(path).columns, schema)).csv(path)
