"""Property checks on random inputs: distributed quantiles and tiles agree
with numpy and with Spark's single-partition built-ins."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.quantiles import exact_quantiles
from marketlens.plans.users import value_quintiles

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=80)


@SETTINGS
@given(vals=values, parts=st.integers(1, 6))
def test_exact_quantiles_match_numpy(spark, vals, parts):
    df = spark.createDataFrame([("g", None if v is None else float(v)) for v in vals], "g string, v double")
    row = exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.75], ["a", "b", "c"], num_partitions=parts).collect()
    present = np.array([v for v in vals if v is not None], dtype=float)
    if len(present) == 0:
        assert row == []
        return
    (r,) = row
    assert r["n"] == len(present)
    for q, name in ((0.1, "a"), (0.5, "b"), (0.75, "c")):
        assert r[name] == pytest.approx(np.quantile(present, q), rel=1e-12, abs=1e-12)


@SETTINGS
@given(amounts=st.lists(st.integers(0, 5), min_size=1, max_size=60), with_null_user=st.booleans(),
       parts=st.integers(1, 5))
def test_quintiles_match_builtin_ntile(spark, amounts, with_null_user, parts):
    rows = [(f"u{i:03d}", Decimal(a)) for i, a in enumerate(amounts)]
    if with_null_user:
        rows[0] = (None, rows[0][1])
    df = spark.createDataFrame(rows, "user_id string, monetary decimal(38,2)")
    ours = value_quintiles(df, {"monetary": "m_score"}, num_partitions=parts)
    builtin = df.withColumn("m_score", F.ntile(5).over(
        Window.orderBy(F.col("monetary").asc(), F.col("user_id").asc_nulls_last())))
    assert sorted(map(tuple, ours.collect()), key=str) == sorted(map(tuple, builtin.collect()), key=str)
