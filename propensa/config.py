"""Names, weights and cut-offs of the propensity model.

Everything the jobs need to know about the seven sources and the scoring rules lives here, as
data, so that one operator serves all five ledgers and every constant has a single home.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ID = "numero_id"

# Source names, in the order the jobs report them.
CUSTOMERS = "clientes"
ESTIMATES = "estimador_ing"
LEDGER_NAMES = ("aho_cte", "bolsillos", "fiducuenta", "inv_virtual_cdt", "invesbot")
SOURCE_NAMES = (CUSTOMERS, ESTIMATES) + LEDGER_NAMES

# Customer-master attributes: four categories, then five money columns.
CUSTOMER_TEXT = ("grupo_edad", "desc_genero", "desc_segmento", "desc_tipo_de_vivienda")
CUSTOMER_MONEY = (
    "ingresos_mensuales",
    "total_egresos_mensuales",
    "total_activos",
    "total_pasivos",
    "total_patrimonio",
)
ESTIMATE = "estimador_ingreso"


@dataclass(frozen=True)
class LedgerSpec:
    """One balance ledger: its source name, column prefix, family and product tokens.

    ``tokens`` pairs each output column suffix with the upper-case text a product name must
    contain for its balance to count in that sub-product sum.
    """

    source: str
    prefix: str
    family: str  # "savings" or "investment"
    tokens: tuple[tuple[str, str], ...] = field(default=())

    @property
    def has_product(self) -> bool:
        return bool(self.tokens)


# The five ledgers. Sub-product columns and the tokens they match, as the base defines them.
LEDGERS = (
    LedgerSpec(
        "aho_cte",
        "aho",
        "savings",
        (("aho_saldo_ahorro_sum", "AHORRO"), ("aho_saldo_corriente_sum", "CORRIENTE")),
    ),
    LedgerSpec("bolsillos", "bol", "savings"),
    LedgerSpec("fiducuenta", "fidu", "investment"),
    LedgerSpec(
        "inv_virtual_cdt",
        "cdt",
        "investment",
        (("cdt_only_saldo_sum", "CDT"), ("inv_virtual_saldo_sum", "VIRTUAL")),
    ),
    LedgerSpec("invesbot", "inv", "investment"),
)
LEDGER_BY_SOURCE = {spec.source: spec for spec in LEDGERS}


def ledger_feature_columns(spec: LedgerSpec) -> list[str]:
    """Output columns of one ledger in the customer base, in base order."""
    p = spec.prefix
    cols = [f"{p}_n_reg", f"{p}_n_meses", f"{p}_saldo_sum", f"{p}_saldo_avg", f"{p}_saldo_max"]
    cols += [name for name, _ in spec.tokens]
    cols.append(f"{p}_saldo_last")
    return cols


LEDGER_COUNT_COLUMNS = tuple(
    c for spec in LEDGERS for c in ledger_feature_columns(spec) if c.endswith(("_n_reg", "_n_meses"))
)
LEDGER_VALUE_COLUMNS = tuple(
    c for spec in LEDGERS for c in ledger_feature_columns(spec) if c not in LEDGER_COUNT_COLUMNS
)

JOINED_COLUMNS = (
    (ID,)
    + CUSTOMER_TEXT
    + CUSTOMER_MONEY
    + (ESTIMATE,)
    + tuple(c for spec in LEDGERS for c in ledger_feature_columns(spec))
)
# The forty numeric columns that the base fills with zero.
ZERO_FILL_COLUMNS = CUSTOMER_MONEY + (ESTIMATE,) + tuple(
    c for spec in LEDGERS for c in ledger_feature_columns(spec)
)
DERIVED_BASE_COLUMNS = (
    "ingreso_disponible_mensual",
    "riqueza_neta",
    "tiene_productos_inversion",
    "tiene_productos_ahorro",
)
BASE_COLUMNS = JOINED_COLUMNS + DERIVED_BASE_COLUMNS
SCORE_COLUMNS = (
    "score_adopcion",
    "segmento_prioridad",
    "monto_potencial_12m",
    "monto_potencial_12m_conservador",
    "usa_invesbot",
    "usa_cdt_o_virtual",
    "usa_fiducuenta",
)
SCORED_COLUMNS = BASE_COLUMNS + SCORE_COLUMNS
FINAL_EXTRA_COLUMNS = (
    "target_proxy",
    "prob_ml_adopcion",
    "segmento_ml",
    "monto_potencial_12m_ml",
    "monto_potencial_12m_ml_conservador",
)
FINAL_COLUMNS = SCORED_COLUMNS + FINAL_EXTRA_COLUMNS


@dataclass(frozen=True)
class ScoreConfig:
    """Weights and cut-offs of the explainable adoption score and the 12-month amount."""

    # Weights of the six score components, in the order they are added.
    w_disponible: float = 0.28
    w_riqueza: float = 0.24
    w_inv_last: float = 0.18
    w_traccion: float = 0.12
    w_estimador: float = 0.10
    w_flag: float = 0.08
    scale_p: float = 0.95  # quantile that maps to 1 on the log scale
    horizon_months: float = 13.0  # months of ledger history that count as full traction
    tier_high_p: float = 0.95  # Alta from this quantile up
    tier_mid_p: float = 0.80  # Media from this quantile up
    # 12-month amount: share of yearly disposable income, of net worth, of investments.
    rate_income: float = 0.15
    rate_wealth: float = 0.015
    rate_investment: float = 0.06
    months_per_year: float = 12.0
    score_floor: float = 0.40  # amount factor is floor + slope * score
    score_slope: float = 0.60
    cap_p: float = 0.99  # potential amount capped at its own quantile
    conservative: float = 0.30
    ml_floor: float = 0.35  # model-adjusted factor is floor + slope * probability
    ml_slope: float = 0.65


SCORE = ScoreConfig()

# Probabilities at which the project reads whole-population quantiles.
PROJECT_PROBS = (0.70, 0.75, 0.80, 0.90, 0.95, 0.99)

TIER_HIGH, TIER_MID, TIER_LOW = "Alta", "Media", "Baja"


@dataclass(frozen=True)
class LabelConfig:
    """Thresholds of the proxy adoption label."""

    min_inv_months: float = 6.0
    inv_last_p: float = 0.70
    inv_hist_p: float = 0.75
    prospect_p: float = 0.80


LABEL = LabelConfig()

# Columns a model must not see: identifiers, outputs, the label's own inputs and investment
# ledgers. Forty-four names.
DENYLIST = (
    "numero_id", "score_adopcion", "segmento_prioridad",
    "monto_potencial_12m", "monto_potencial_12m_conservador",
    "target_proxy", "prob_ml_adopcion", "segmento_ml",
    "monto_potencial_12m_ml", "monto_potencial_12m_ml_conservador",
    "ingreso_disponible_mensual", "riqueza_neta",
    "ingresos_mensuales", "total_egresos_mensuales",
    "total_activos", "total_pasivos", "total_patrimonio",
    "tiene_productos_inversion", "tiene_productos_ahorro",
    "aho_n_reg", "bol_n_reg", "usa_invesbot", "usa_cdt_o_virtual", "usa_fiducuenta",
    "fidu_n_reg", "fidu_n_meses", "fidu_saldo_sum", "fidu_saldo_avg", "fidu_saldo_max",
    "fidu_saldo_last",
    "cdt_n_reg", "cdt_n_meses", "cdt_saldo_sum", "cdt_saldo_avg", "cdt_saldo_max",
    "cdt_saldo_last",
    "cdt_only_saldo_sum", "inv_virtual_saldo_sum",
    "inv_n_reg", "inv_n_meses", "inv_saldo_sum", "inv_saldo_avg", "inv_saldo_max",
    "inv_saldo_last",
)


@dataclass(frozen=True)
class ModelConfig:
    """Hold-out split and the two classifiers."""

    test_fraction: float = 0.25
    seed: int = 42
    lr_max_iter: int = 1000
    rf_trees: int = 200
    rf_depth: int = 10
    rf_min_leaf: int = 80
    rf_max_bins: int = 32
    rf_node_memory_mb: int = 1024
    rf_partitions: int = 16  # at least; each holds at most rf_partition_rows
    rf_partition_rows: int = 250_000
    decision_threshold: float = 0.5
    top_p: float = 0.90  # top decile starts at this quantile of the probability
    campaign_size: int = 20000


MODEL = ModelConfig()


def _field(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


# Declared schemas of the seven sources: the columns every job needs, with their types.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    CUSTOMERS: T.StructType(
        [_field(ID, T.LongType())]
        + [_field(c, T.StringType()) for c in CUSTOMER_TEXT]
        + [_field(c, T.DoubleType()) for c in CUSTOMER_MONEY]
    ),
    ESTIMATES: T.StructType([_field(ID, T.LongType()), _field(ESTIMATE, T.DoubleType())]),
}
for _spec in LEDGERS:
    SOURCE_SCHEMAS[_spec.source] = T.StructType(
        [_field(ID, T.LongType()), _field("fecha", T.StringType())]
        + ([_field("producto", T.StringType())] if _spec.has_product else [])
        + [_field("saldo", T.DoubleType())]
    )

# Landing time of ledger rows; read when present, needed only by time-aware jobs.
LOADED_AT = "cargado_en"
