"""Small grouped reports over the scored and final bases.

Each report groups by a handful of low-cardinality keys (tiers, segments, flag combinations), so
partial aggregation shrinks every input task to a few rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.config import ID, MODEL
from propensa.functions import ratio_or


def _customers() -> Column:
    """Customers counted by non-NULL id."""
    return F.count(F.col(ID)).cast("long").alias("clientes")


def segment_summary(scored: DataFrame, *by: str) -> DataFrame:
    """Per heuristic tier: customers, mean score and total amounts, in tier-name order. ``by`` adds keys before the tier."""
    keys = [*by, "segmento_prioridad"]
    return (
        scored.groupBy(*keys)
        .agg(
            _customers(),
            F.avg("score_adopcion").alias("score_promedio"),
            F.sum("monto_potencial_12m").alias("monto_total"),
            F.sum("monto_potencial_12m_conservador").alias("monto_conservador_total"),
        )
        .orderBy(*keys)
    )


def ml_segment_summary(final: DataFrame) -> DataFrame:
    """Per model-based tier: customers, mean probability and total conservative amount."""
    return (
        final.groupBy("segmento_ml")
        .agg(
            _customers(),
            F.avg("prob_ml_adopcion").alias("prob_promedio"),
            F.sum("monto_potencial_12m_ml_conservador").alias("monto_conservador_total"),
        )
        .orderBy("segmento_ml")
    )


def population_kpis(labelled: DataFrame) -> DataFrame:
    """Customer count and shares of investors, digital investors, negative ids and positives."""
    known = labelled.where(F.col(ID).isNotNull())
    n = F.count(F.lit(1))

    def share(cond: Column) -> Column:
        return ratio_or(F.sum(F.when(cond, 1).otherwise(0)), n, 0.0)

    return known.agg(
        n.cast("long").alias("clientes"),
        share(F.col("tiene_productos_inversion") == 1).alias("pct_inversion"),
        share(F.col("usa_invesbot") == 1).alias("pct_invesbot"),
        share(F.col(ID) < 0).alias("pct_ids_negativos"),
        share(F.col("target_proxy") == 1).alias("pct_target"),
    )


WHITE_SPACE = " \t\n\x0b\f\r\xa0"


def normalized(column: str) -> Column:
    """A text column with surrounding white space removed and lower-cased."""
    return F.lower(F.btrim(F.col(column), F.lit(WHITE_SPACE)))


def normalized_segment() -> Column:
    return normalized("desc_segmento")


def tier_mix_by_segment(scored: DataFrame) -> DataFrame:
    """Share of each tier within each commercial segment (NULL segment is its own)."""
    counts = scored.groupBy(normalized_segment().alias("segmento"), "segmento_prioridad").agg(
        F.count(F.lit(1)).cast("long").alias("clientes")
    )
    # The window runs over the small grouped result: one partition per segment, a few rows each.
    seg_total = F.sum("clientes").over(Window.partitionBy("segmento"))
    return counts.select("segmento", "segmento_prioridad", "clientes", (F.col("clientes") / seg_total).alias("share"))


def amount_by_tier_and_segment(scored: DataFrame) -> DataFrame:
    return scored.groupBy(normalized_segment().alias("segmento"), "segmento_prioridad").agg(
        F.count(F.lit(1)).cast("long").alias("clientes"),
        F.sum("monto_potencial_12m").alias("monto_total"),
        F.sum("monto_potencial_12m_conservador").alias("monto_conservador_total"),
    )


def top_customers(df: DataFrame, score_col: str, k: int = MODEL.campaign_size) -> DataFrame:
    """The ``k`` rows with the highest score, descending, ties by id ascending with NULL last.

    A score that at least ``k`` rows reach is found first, from a sketch with a guaranteed rank
    error. Rows below it are left out before the sort, so the task that merges the tasks' best rows
    gets little more than ``k`` of them, however many tasks there are.
    """
    accuracy = 10_000
    scored = df.where(F.col(score_col).isNotNull()).count()
    if scored > k:
        share = max(0.0, 1 - k / scored - 2 / accuracy)
        reached = df.agg(F.percentile_approx(score_col, share, accuracy)).first()[0]
        df = df.where(F.col(score_col) >= reached)
    return df.orderBy(F.col(score_col).desc_nulls_last(), F.col(ID).asc_nulls_last()).limit(k)


def label_by_tier(labelled: DataFrame) -> DataFrame:
    return (
        labelled.groupBy("segmento_prioridad")
        .agg(
            F.count(F.lit(1)).cast("long").alias("clientes"),
            F.sum(F.when(F.col("target_proxy") == 1, 1).otherwise(0)).cast("long").alias("positivos"),
        )
        .withColumn("tasa", ratio_or(F.col("positivos"), F.col("clientes"), None))
        .orderBy("segmento_prioridad")
    )


def tier_agreement(final: DataFrame) -> DataFrame:
    return final.groupBy("segmento_prioridad", "segmento_ml").agg(F.count(F.lit(1)).cast("long").alias("clientes"))


def product_family_mix(base: DataFrame) -> DataFrame:
    """Customers by their combination of held products across the five ledgers."""
    flags = {
        name: (F.coalesce(F.col(f"{name}_n_reg"), F.lit(0)) > 0).cast("int").alias(name)
        for name in ("aho", "bol", "fidu", "cdt", "inv")
    }
    return base.groupBy(*flags.values()).agg(F.count(F.lit(1)).cast("long").alias("clientes"))


def tier_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Moves between tiers from an earlier run to the current one, matched by id.

    NULL ids are matched to each other (null-safe join), so the NULL-id customer counts too.
    """
    b = before.select(F.col(ID).alias("_id_b"), F.col("segmento_prioridad").alias("tier_antes"))
    a = after.select(F.col(ID).alias("_id_a"), F.col("segmento_prioridad").alias("tier_ahora"))
    joined = b.join(a, b["_id_b"].eqNullSafe(a["_id_a"]), "full")
    return joined.groupBy("tier_antes", "tier_ahora").agg(F.count(F.lit(1)).cast("long").alias("clientes"))


CUBE_TEXT = ("grupo_edad", "desc_genero", "desc_segmento", "desc_tipo_de_vivienda")
ALL_VALUES = "TODOS"


def dashboard_cube(scored: DataFrame) -> DataFrame:
    """Customers, scores and amounts for every subset of four demographics and the tier.

    A dimension outside the subset holds ``TODOS``. A missing value is a group of its own and stays
    NULL: what tells them apart is which dimensions a row was grouped by, not its values. The base is
    added up once per combination of all five, and the subtotals come from those few rows.
    """
    dims = [*CUBE_TEXT, "segmento_prioridad"]
    finest = scored.groupBy(*[normalized(c).alias(c) for c in CUBE_TEXT], "segmento_prioridad").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.expr("int(tiene_productos_inversion = 1)")).alias("investors"),
        F.sum("score_adopcion").alias("score"),
        F.sum("monto_potencial_12m").alias("amount"),
        F.sum("monto_potencial_12m_conservador").alias("conservative"),
    )
    sums = finest.cube(*dims).agg(
        *[F.grouping(c).alias(f"_all_{c}") for c in dims],
        F.sum("n").alias("clientes"),
        F.sum("investors").alias("inversionistas"),
        (F.sum("score") / F.sum("n")).alias("score_promedio"),
        F.sum("amount").alias("monto_total"),
        F.sum("conservative").alias("monto_conservador_total"),
    )
    named = [F.when(F.col(f"_all_{c}") == 1, ALL_VALUES).otherwise(F.col(c)).alias(c) for c in dims]
    return sums.select(*named, "clientes", "inversionistas", "score_promedio", "monto_total", "monto_conservador_total")
