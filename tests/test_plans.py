"""Physical plans: built-in expressions only, pruned scans, pushed filters, partial limits."""

import pytest
from pyspark.sql import functions as F

from starforge.plans import history, profiling, reports, segments
from starforge.sources.feeds import read_feed
from support import data_dir


def plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [
    segments.order_value_bands, segments.order_rank_by_year, segments.top_orders_per_year,
    profiling.landing_file_summary, profiling.latest_order_versions,
    history.product_history, history.fact_product_as_ordered, reports.sales_by_customer,
])
def test_no_python_in_plans(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(segments.order_value_bands(spark, data_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("customer_id" not in line for line in schemas)


def test_arrival_filter_reaches_the_scan(spark):
    feed = read_feed(spark, data_dir("sf0.001"), "orders")
    text = plan(feed.filter(F.col("landed_at") < F.lit("2022-01-01").cast("timestamp")))
    assert "PushedFilters: [IsNotNull(landed_at), LessThan(landed_at" in text


def test_latest_version_limits_before_the_shuffle(spark):
    text = plan(profiling.latest_order_versions(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text
