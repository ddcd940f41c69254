"""Property tests for name normalization and value cleaning."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DoubleType

from flowprofiler.functions.expressions import filled
from flowprofiler.functions.names import normalize_name


@given(st.text(alphabet=st.characters(codec="utf-8"), max_size=30))
def test_normalizing_is_idempotent_and_clean(raw):
    once = normalize_name(raw)
    assert normalize_name(once) == once
    assert not any(ch in once for ch in " /.")
    assert once == once.lower()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)), min_size=1, max_size=40))
def test_filled_values_are_finite_and_keep_finite_inputs(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["x"] for r in df.select(filled("x", DoubleType()).alias("x")).collect()]
    for v, g in zip(values, got):
        assert math.isfinite(g)
        assert g == (v if v is not None and math.isfinite(v) else 0.0)
