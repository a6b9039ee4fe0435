"""What the model of observed first investments may know."""

from __future__ import annotations

import oracle
from pyspark.sql import functions as F

from propensa.config import ID, LEDGER_NAMES
from propensa.functions import month_of
from propensa.plans.adoption import LEARNED, adoption_after
from propensa.plans.base import open_sources


def test_later_rows_reach_the_model_only_as_the_outcome(spark, odd):
    frames = open_sources(spark, odd)
    early = {name: frames[name].where(month_of(F.col("fecha")) <= LEARNED[1]) for name in LEDGER_NAMES}
    whole, cut = adoption_after(frames, LEARNED), adoption_after({**frames, **early}, LEARNED)
    oracle.assert_same(oracle.spark_frame(whole.drop("target_proxy")), oracle.spark_frame(cut.drop("target_proxy")), keys=[ID])
    assert cut.where("target_proxy = 1").isEmpty() and not whole.where("target_proxy = 1").isEmpty()
    assert whole.where("tiene_productos_inversion = 1").isEmpty()
