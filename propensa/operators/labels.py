"""Proxy adoption label and the seeded, exactly stratified hold-out split."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.config import ID, LABEL, MODEL, LabelConfig
from propensa.operators.quantiles import exact_quantiles
from propensa.operators.scoring import inv_hist, inv_last, inv_months


@dataclass(frozen=True)
class LabelStats:
    """Whole-population thresholds of the label, taken before any split."""

    inv_last: float | None
    inv_hist: float | None
    disponible: float | None
    riqueza: float | None


def label_stats(base: DataFrame, cfg: LabelConfig = LABEL) -> LabelStats:
    df = base.select(
        inv_last().alias("inv_last"),
        inv_hist().alias("inv_hist"),
        F.col("ingreso_disponible_mensual"),
        F.col("riqueza_neta"),
    )
    wanted = {
        "inv_last": cfg.inv_last_p,
        "inv_hist": cfg.inv_hist_p,
        "ingreso_disponible_mensual": cfg.prospect_p,
        "riqueza_neta": cfg.prospect_p,
    }
    qs = exact_quantiles(df, list(wanted), sorted(set(wanted.values())))
    return LabelStats(*[qs[(c, p)] for c, p in wanted.items()])


def _ge(x: Column, q: float | None) -> Column:
    return F.lit(False) if q is None else (x >= F.lit(q))


def proxy_label(stats: LabelStats, cfg: LabelConfig = LABEL) -> Column:
    """1 for an active investor with traction and income, or a well-off saver; else 0."""
    investor = F.col("tiene_productos_inversion") == 1
    active = (
        investor
        & (F.col("ingreso_disponible_mensual") > 0)
        & ((inv_months() >= F.lit(cfg.min_inv_months)) | _ge(inv_last(), stats.inv_last) | _ge(inv_hist(), stats.inv_hist))
    )
    prospect = (
        (F.col("tiene_productos_inversion") == 0)
        & (F.col("tiene_productos_ahorro") == 1)
        & _ge(F.col("ingreso_disponible_mensual"), stats.disponible)
        & _ge(F.col("riqueza_neta"), stats.riqueza)
    )
    return F.when(F.coalesce(active, F.lit(False)) | F.coalesce(prospect, F.lit(False)), 1).otherwise(0).cast("int")


def with_proxy_label(base: DataFrame, cfg: LabelConfig = LABEL) -> DataFrame:
    return base.withColumn("target_proxy", proxy_label(label_stats(base, cfg), cfg))


def holdout_quotas(class_counts: dict[int, int], fraction: float) -> dict[int, int]:
    """Test rows per class: ``ceil(fraction * n)`` in total, shared by largest remainder.

    Equal remainders go to the smaller class label first.
    """
    n = sum(class_counts.values())
    total = math.ceil(fraction * n)
    if n == 0:
        return {c: 0 for c in class_counts}
    exact = {c: total * k / n for c, k in class_counts.items()}
    quotas = {c: math.floor(x) for c, x in exact.items()}
    left = total - sum(quotas.values())
    for c in sorted(class_counts, key=lambda c: (-(exact[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


def split_key(seed: int) -> Column:
    """Seeded pseudo-random order key of a customer: md5 of ``"<seed>:<id>"`` as hex text."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(ID).cast("string")))


def quota_cuts(keyed: DataFrame, label: str, quotas: dict[int, int]) -> dict[int, str]:
    """Per class, the text that exactly its quota of the hexadecimal keys in ``_key`` sort before.

    Each pass counts keys by three more digits within the one prefix where the quota runs out, so a
    class gives at most 4,096 counts a pass, and a billion rows need about four passes.
    """
    cuts, prefixes, left = {}, {c: "" for c in quotas}, dict(quotas)
    digits = 0
    while prefixes:
        digits += 3
        inside = [(F.col(label) == c) & F.col("_key").startswith(prefix) for c, prefix in prefixes.items()]
        counted = keyed.where(reduce(Column.__or__, inside)).groupBy(label, F.substring("_key", 1, digits).alias("prefix")).count()
        found = sorted((r[label], r["prefix"], r["count"]) for r in counted.collect())
        for c in list(prefixes):
            cuts[c] = "g"  # sorts after every key: the whole class, unless the quota runs out below
            for _, prefix, n in (row for row in found if row[0] == c):
                if left[c] < n:
                    cuts[c] = prefix
                    break
                left[c] -= n
            if left[c] == 0 or cuts[c] == "g" or digits > 32:
                del prefixes[c]
            else:
                prefixes[c] = cuts[c]
    return cuts


def stratified_split(
    labelled: DataFrame,
    label: str = "target_proxy",
    fraction: float = MODEL.test_fraction,
    seed: int = MODEL.seed,
) -> DataFrame:
    """Adds ``conjunto`` = 'test' for the first quota of each class in seeded key order.

    Ids must be unique. Each row is compared with its class's cut, so no row moves between tasks.
    """
    keyed = labelled.select(label, split_key(seed).alias("_key"))
    counts = {r[label]: r["count"] for r in keyed.groupBy(label).count().collect()}
    conjunto = F.lit("train")
    for c, cut in quota_cuts(keyed, label, holdout_quotas(counts, fraction)).items():
        conjunto = F.when((F.col(label) == c) & (split_key(seed) < cut), "test").otherwise(conjunto)
    return labelled.withColumn("conjunto", conjunto)
