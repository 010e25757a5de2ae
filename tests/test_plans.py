"""Physical-plan checks: the work stays in the JVM, scans are pruned, joins are shaped for scale."""

from starmart import jobs
from starmart.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_typing_runs_without_python(spark, tables_dir):
    plan = _plan(jobs.typed_sales(spark, tables_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan


def test_fact_adds_no_shuffle_and_prunes_columns(spark, tables_dir):
    plan = _plan(jobs.fact_orders(spark, tables_dir))
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert "store_name" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_star_join_broadcasts_small_dimensions(spark, tables_dir):
    df = jobs.star_join(spark, tables_dir)
    df.collect()
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan


def test_report_reads_only_needed_columns(spark, tables_dir):
    plan = _plan(jobs.revenue_by_quarter_category(spark, tables_dir))
    read_schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert read_schemas
    assert all("item_description" not in line and "store_location" not in line for line in read_schemas)


def test_grouped_reports_aggregate_partially_before_shuffle(spark, tables_dir):
    plan = _plan(jobs.daily_store_sales(spark, tables_dir))
    assert "partial_count" in plan or "partial_sum" in plan
