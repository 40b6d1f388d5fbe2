"""Plan properties: no Python evaluation in any job, and results that do not
depend on how the input happens to be partitioned."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import approx, catalog, categories, kpis, quality, repurchase, reviews, sellers
from marketlens.plans.catalog import Models
from marketlens.sources.raw import RAW_TABLES, RawTables

from compare import assert_rows_equal, spark_rows

JOBS = [
    catalog.run_build_orders_obt, catalog.run_build_items_atomic, catalog.run_build_user_rfm,
    quality.run_dq_gate, quality.run_raw_table_profile, reviews.run_describe_order_metrics,
    reviews.run_delay_review_spearman, reviews.run_bad_review_design_matrix, repurchase.run_welch_delay_test,
    repurchase.run_state_delay_bootstrap_ci, categories.run_hook_category_screen, sellers.run_seller_segments,
    kpis.run_route_delivery_kpis, kpis.run_review_lag_profile, approx.run_approx_category_buyers,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_in_plans(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_models_do_not_depend_on_input_partitioning(spark, sf_dir):
    plain = Models(RawTables(spark, sf_dir))
    shuffled_frames = {
        t: RawTables(spark, sf_dir).table(t).repartition(7, F.rand(3)) for t in RAW_TABLES
    }
    shuffled = Models(RawTables.from_frames(spark, **shuffled_frames), num_partitions=5)
    for name in ("obt", "items", "first_order", "first_categories", "rfm"):
        assert_rows_equal(spark_rows(getattr(plain, name))[1], spark_rows(getattr(shuffled, name))[1])
