"""Plan shape: filters reach the scan, one shuffle by key for cleaning, no Python on line paths."""

from tillroll.operators import sales
from tillroll.plans.inputs import clean_lines


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_cleaning_pushes_filters_and_shuffles_once(spark, sf0001):
    plan = _plan(clean_lines(spark, sf0001))
    pushed = plan.split("PushedFilters: [")[1].split("], ")[0]
    assert "IsNotNull(customer_id)" in pushed
    assert "Not(In(stock_code" in pushed
    assert plan.count("Exchange hashpartitioning(invoice_no") == 1
    # One line per key leaves each task: the limit stands below the shuffle by key.
    assert "WindowGroupLimit" in plan.split("Exchange hashpartitioning(invoice_no")[1]
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_top_customers_limits_before_the_final_sort(spark, sf0001):
    plan = _plan(sales.top_customers(clean_lines(spark, sf0001)))
    assert "WindowGroupLimit" in plan or "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<row_id:bigint,invoice_no:string,stock_code:string,quantity:bigint" in plan
    assert "description" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_checkpoint_folder_is_the_sessions_own(spark):
    from tillroll.session import ensure_checkpoint_dir

    folder = ensure_checkpoint_dir(spark)
    assert folder
    assert ensure_checkpoint_dir(spark) == folder
