"""Plan shape of the feature step: JVM-only, partitioned windows, bounded exchanges."""

from barsmith.plans import market


def test_feature_plan(spark, data_dir):
    plan = market.feature_table(spark, f"{data_dir}/sf0.001")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "Exchange SinglePartition" not in plan
    assert "PushedFilters: [IsNotNull(bar_date), GreaterThanOrEqual(bar_date" in plan


def test_latest_bar_scan_prunes_columns(spark, data_dir):
    plan = market.bar_clean(spark, f"{data_dir}/sf0.001").select("ticker", "close")._jdf \
        .queryExecution().executedPlan().toString()
    assert "ingested_at" not in plan.split("ReadSchema:")[1]
