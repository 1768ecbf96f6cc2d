"""Physical plans: the work stays in the JVM, scans read only what they need, one shuffle."""

from blightwatch.plans import buildings, charts, feeds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_plan(spark, sf001):
    plan = _plan(buildings.feature_table(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan


def test_joined_rollups_keep_their_partitioning(spark, sf001):
    plan = _plan(buildings.building_features_joined(spark, sf001))
    # one shuffle for each of the four rollups, none for the joins
    assert plan.count("Exchange hashpartitioning") == 4


def test_scan_reads_only_used_columns(spark, sf001):
    plan = _plan(charts.mailing_state_counts(spark, sf001))
    assert "ReadSchema: struct<MailingState:string,ViolationAddress:string>" in plan


def test_row_counts_never_group_rows(spark, sf001):
    plan = _plan(feeds.row_counts(spark, sf001))
    assert "hashpartitioning" not in plan


def test_reads_never_depend_on_the_number_of_cores(spark, sf001):
    from blightwatch.sources.tables import read_feed

    assert "Exchange" not in _plan(read_feed(spark, sf001, "crimes"))


def test_grid_cells_parse_each_address_once(spark, sf001):
    assert _plan(feeds.grid_cells(spark, sf001)).count("regexp_extract(") <= 2


def test_scoring_stays_in_the_jvm(spark):
    from pyspark.ml.linalg import Vectors

    from blightwatch.operators import models

    rows = [(f"b{i}", Vectors.dense([float(i % 5), 1.0]), float(i % 2)) for i in range(40)]
    df = spark.createDataFrame(rows, ["id", "features", "label"])
    fitted = models.logistic_regression().fit(df)
    plan = _plan(models.score(fitted, df))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
