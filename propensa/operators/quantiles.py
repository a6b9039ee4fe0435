"""Exact and approximate whole-table quantiles.

``Q(x, p)`` is the exact quantile linearly interpolated at position ``p * (n - 1)`` of the
ascending non-NULL values: ``lo + (hi - lo) * frac`` where ``lo`` and ``hi`` are the values at
ranks ``floor`` and ``floor + 1``.

Spark's exact ``percentile`` merges every distinct value of a column into one task, which does
not hold at billions of rows. Here an exact quantile is a rank selection that closes in on its values:

1. Count the non-NULL values of each column (one aggregate) and derive the target ranks.
2. While the span of values around a target holds more than ``max_direct`` of them, cut it into about
   a thousand pieces and count each. The target lies in the piece where the running count passes its
   rank, and that piece is the next span. Pieces get narrower by the value's size at first, and are
   equally wide after that.
3. Once a span is small, every distinct value is a piece of its own, and the ranks are read off.

All columns and targets advance together, so a few passes over the data do for any number of them. A
task sends one count per piece, and only a handful of numbers per target reach the driver. Small
inputs go straight to step 3, so both paths give identical results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_DIRECT = 200_000
_PIECES = 1_000


@dataclass
class _Target:
    gid: int
    rank: int  # among the values of the span
    size: int  # values in the span
    lo: float = -math.inf  # the span is [lo, hi]; NaN sorts after every number
    hi: float = math.nan
    idle: int = 0  # cuts that left the span as it was; infinite values can't be cut apart
    value: float | None = None


def positions(n: int, p: float) -> tuple[int, int, float]:
    """Lower rank, upper rank and interpolation weight of quantile ``p`` among ``n`` values."""
    pos = p * (n - 1)
    lower = math.floor(pos)
    frac = pos - lower
    upper = min(lower + 1, n - 1) if frac > 0 else lower
    return lower, upper, frac


def interpolate(lo: float, hi: float, frac: float) -> float:
    if frac == 0 or lo == hi:
        return float(lo)
    return lo + (hi - lo) * frac


def select_ranks(
    long_df: DataFrame,
    counts: dict[int, int],
    ranks: dict[int, set[int]],
    max_direct: int = DEFAULT_MAX_DIRECT,
) -> dict[tuple[int, int], float]:
    """Exact value at each 0-based rank of the ascending values of each group.

    ``long_df`` has an integer group column ``gid`` and a double ``v`` without NULLs;
    ``counts`` gives each group's row count.
    """
    targets = {(g, k): _Target(g, k, counts[g]) for g, ks in ranks.items() for k in sorted(ks)}
    while unknown := [t for t in targets.values() if t.value is None]:
        _narrow(long_df, unknown, max_direct)
    return {key: t.value for key, t in targets.items()}


def _piece() -> Column:
    """Which piece of its span a value lies in: never a lower one than a smaller value's."""
    v, lo, hi = F.col("v"), F.col("lo"), F.col("hi")
    by_size = F.signum(v) * F.log1p(F.abs(v) * 1_000) * 100
    return F.when(~F.col("cut"), v).when(lo == -math.inf, F.rint(by_size)).otherwise(F.rint((v - lo) / (hi - lo) * _PIECES))


def span_pieces(long_df: DataFrame, spans: Sequence[tuple[int, float, float, bool]]) -> DataFrame:
    """Counts, smallest and largest values of the spans' pieces: one row per piece, however many values it holds.

    A span is a group, its lowest and highest value, and whether to cut it; otherwise each distinct value
    is a piece.
    """
    numbered = [(i, *span) for i, span in enumerate(spans)]
    table = long_df.sparkSession.createDataFrame(numbered, "span int, of int, lo double, hi double, cut boolean")
    inside = (F.col("gid") == F.col("of")) & (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))
    return long_df.select("gid", "v").join(F.broadcast(table), inside).groupBy("span", _piece().alias("piece")).agg(
        F.count("*").alias("n"), F.min("v").alias("first"), F.max("v").alias("last")
    )


def _narrow(long_df: DataFrame, targets: list[_Target], max_direct: int) -> None:
    """Moves each target to the piece of its span that holds its rank, in one pass over the data."""
    spans: dict[tuple, int] = {}
    wanted = []
    for i, t in enumerate(targets):
        cut = t.size > max_direct and t.idle < 2
        wanted.append((i, spans.setdefault((t.gid, t.lo, t.hi, cut), len(spans)), t.rank))
    earlier = Window.partitionBy("span").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    placed = span_pieces(long_df, list(spans)).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    ranks = long_df.sparkSession.createDataFrame(wanted, "target int, at int, rank long")
    holds = (F.col("span") == F.col("at")) & (F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("n"))
    found = placed.join(F.broadcast(ranks), holds).select("target", "first", "last", "before", "n").collect()
    if len(found) < len(targets):
        raise ValueError("a group holds fewer values than its given count")
    for row in found:
        t = targets[row["target"]]
        t.idle += row["n"] == t.size
        t.lo, t.hi, t.size, t.rank = row["first"], row["last"], row["n"], t.rank - row["before"]
        if t.lo == t.hi or math.isnan(t.lo):
            t.value = float(t.lo)


def stack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long form (gid, v) of several numeric columns, NULLs dropped; gid is the column's index."""
    pairs = F.array(
        *[F.struct(F.lit(i).alias("gid"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)]
    )
    return df.select(F.inline(pairs)).where(F.col("v").isNotNull())


def quantile_values(
    long_df: DataFrame,
    n_groups: int,
    probs: Sequence[float],
    max_direct: int = DEFAULT_MAX_DIRECT,
    counts: dict[int, int] | None = None,
) -> dict[tuple[int, float], float | None]:
    """Exact interpolated quantiles of each group of a long (gid, v) frame.

    ``counts`` (non-NULL values per group) may be given when the caller already knows them.
    """
    if counts is None:
        count_row = long_df.agg(
            *[F.count_if(F.col("gid") == g).alias(f"n{g}") for g in range(n_groups)]
        ).first()
        counts = {g: int(count_row[f"n{g}"]) for g in range(n_groups)}
    ranks: dict[int, set[int]] = {}
    for g, n in counts.items():
        if n == 0:
            continue
        for p in probs:
            lower, upper, _ = positions(n, p)
            ranks.setdefault(g, set()).update({lower, upper})
    values = select_ranks(long_df, counts, ranks, max_direct) if ranks else {}
    out: dict[tuple[int, float], float | None] = {}
    for g, n in counts.items():
        for p in probs:
            if n == 0:
                out[(g, p)] = None
                continue
            lower, upper, frac = positions(n, p)
            out[(g, p)] = interpolate(values[(g, lower)], values[(g, upper)], frac)
    return out


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    max_direct: int = DEFAULT_MAX_DIRECT,
    counts: dict[str, int] | None = None,
) -> dict[tuple[str, float], float | None]:
    """Exact interpolated quantiles of several columns of ``df``, in one batch.

    ``counts`` gives each column's number of non-NULL values when the caller knows it already.
    """
    if counts is None:
        counts = non_null_counts(df, columns)
    counts = {i: int(counts[c]) for i, c in enumerate(columns)}
    long_df = stack_columns(df, columns)
    vals = quantile_values(long_df, len(columns), probs, max_direct, counts)
    return {(c, p): vals[(i, p)] for i, c in enumerate(columns) for p in probs}


def non_null_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Non-NULL values per column, counted on the wide frame (no explode)."""
    row = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    return {c: int(row[f"n{i}"]) for i, c in enumerate(columns)}


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = 10_000
) -> dict[tuple[str, float], float | None]:
    """Quantiles within a rank error of ``n / accuracy``: each is a value of the column.

    ``percentile_approx`` keeps a bounded sketch per task and merges sketches, so its memory
    does not grow with the data.
    """
    row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(f"q{i}") for i, c in enumerate(columns)]
    ).first()
    out = {}
    for i, c in enumerate(columns):
        qs = row[f"q{i}"]
        for j, p in enumerate(probs):
            out[(c, p)] = None if qs is None else float(qs[j])
    return out


QUANTILE_SCHEMA = T.StructType(
    [
        T.StructField("columna", T.StringType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("valor", T.DoubleType()),
    ]
)


def quantile_table(spark: SparkSession, values: dict[tuple[str, float], float | None]) -> DataFrame:
    """Small (column, p, value) table of already computed quantiles."""
    rows = [(c, float(p), None if v is None else float(v)) for (c, p), v in values.items()]
    return spark.createDataFrame(rows, QUANTILE_SCHEMA)
