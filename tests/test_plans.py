"""Plan shape: filters and column pruning reach the scans, no Python runs in the report plans."""

import pytest

from marginkit import jobs
from marginkit.operators import margins
from marginkit.sources import sinks
from marginkit.sources.tables import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_reaches_the_scan(spark, sf0001):
    plan = _plan(margins.period_filter(Inputs(spark, sf0001).deliveries, "2026-06-01", "2026-06-30"))
    assert "PushedFilters: [IsNotNull(delivery_ts), GreaterThanOrEqual(delivery_ts" in plan


def test_brand_summary_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.margin_by_brand(spark, sf0001))
    scan = [line for line in plan.splitlines() if "deliveries.parquet" in line][0]
    assert "description" not in scan and "buyer" not in scan and "exported_at" not in scan


def test_latest_snapshot_is_a_pushed_scalar_filter(spark, sf0001):
    plan = _plan(jobs.cost_table_build(spark, sf0001))
    assert "EqualTo(snapshot,ScalarSubquery" in plan


def test_no_python_evaluation_in_report_plans(spark, sf0001):
    for name in ["line_margins", "margin_by_customer", "summary_display", "uncovered_by_code",
                 "cost_source_comparison", "workbook_sales_scan"]:
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_summaries_aggregate_partially_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.margin_by_customer(spark, sf0001))
    assert "partial_sum" in plan and "Expand" in plan


def test_cost_side_over_the_bound_is_not_broadcast(spark, sf0001):
    from marginkit.plans.sizing import MAX_ROWS_SETTING
    inp = Inputs(spark, sf0001)
    cost = jobs._cost(inp)
    small = margins.costed_lines(inp.deliveries, cost)
    spark.conf.set(MAX_ROWS_SETTING, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        large = margins.costed_lines(inp.deliveries, cost)
        plan = _plan(large)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        cols = ["delivery_no", "line_no", "currency", "unit_cost", "margin_amount"]
        assert large.select(*cols).exceptAll(small.select(*cols)).count() == 0
        assert small.count() == large.count()
    finally:
        spark.conf.unset(MAX_ROWS_SETTING)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_partitioned_lines_are_written_without_sorting_them(spark, tmp_out, monkeypatch):
    lines = spark.range(1000).selectExpr("id", "concat('2026-0', 1 + id % 9) as period")
    during, write = [], type(lines.write).parquet
    monkeypatch.setattr(type(lines.write), "parquet", lambda self, path: (during.append(int(spark.conf.get(sinks.OPEN_PARTITIONS_SETTING))), write(self, path)))
    before = spark.conf.get(sinks.OPEN_PARTITIONS_SETTING)
    sinks.publish(lines, f"{tmp_out}/lines", ["period"])
    assert during[0] >= 24 and spark.conf.get(sinks.OPEN_PARTITIONS_SETTING) == before
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_out}/lines").collect())) == sorted(map(tuple, lines.collect()))


@pytest.mark.parametrize("ts, period", [("2026-06-30 23:59:59", "2026-06"), ("0987-12-01 00:00:00", "0987-12"), ("+12026-01-02 00:00:00", "+12026-01"), (None, None)])
def test_months_are_named_alike_in_every_year(spark, ts, period):
    assert spark.range(1).select(margins.period_of(margins.F.lit(ts).cast("timestamp_ntz"))).first()[0] == period
