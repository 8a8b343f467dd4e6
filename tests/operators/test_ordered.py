"""Tests that window scans over sliced groups match Spark's native window functions."""

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from caseload.operators.ordered import (
    WindowScan,
    nulls_last,
    number_rows,
    rank_rows,
    scan_groups,
)
from caseload.operators.staging import stage
from caseload.session import session_setting
from tests.support.rows import assert_rows, table


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and a third have a null key."""
    return spark.range(6000, numPartitions=4).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS k",
        "nullif(id * 7919 % 13, 0) AS day",
        "nullif(id % 5, 2) AS x",
    )


@pytest.mark.parametrize("by", [[], ["k"]])
def test_scan_groups_matches_native_windows_across_slices(skewed, by, either_size):
    x = F.col("x")
    ordered_window = Window.partitionBy(*by).orderBy(F.asc_nulls_last("day"), "id")
    sums = [
        F.zeroifnull(F.sum(x).over(window))
        for window in (ordered_window, Window.partitionBy(*by))
    ]
    expected_columns = [*sums, F.lag(x).over(ordered_window)]
    scan = WindowScan(
        by,
        [*nulls_last("day"), "id"],
        running={"r": x},
        totals={"t": x},
        previous={"p": x},
    )
    assert_rows(
        scan_groups(skewed, scan), skewed.select("*", *expected_columns).collect()
    )


def test_large_groups_are_split_across_partitions(spark, skewed, as_if_large):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        pdf = (
            number_rows(skewed, ["k"], ["id"], "n")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert pdf[pdf.k == 0].task.nunique() > 3 and pdf[pdf.k.isna()].task.nunique() > 3
    assert pdf.task.value_counts().max() < len(pdf) / 3
    assert pdf.n.isna().equals(pdf.k.isna())


def test_ties_share_the_lowest_rank(spark, either_size):
    ranked = rank_rows(
        table(spark, "x int", 5, 5, 1, 9, None), "x", "rising", "falling"
    )
    assert_rows(
        ranked, [(1, 0, 3), (5, 1, 1), (5, 1, 1), (9, 3, 0), (None, None, None)]
    )


def test_task_retries_do_not_change_row_counts_or_row_numbers(spark, as_if_large):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise RuntimeError("executor lost")

    flaky_df = spark.range(3000, numPartitions=3).mapInArrow(
        fail_first_attempt, "id long"
    )
    assert stage(flaky_df).n_rows == 3000
    assert_rows(
        number_rows(flaky_df, [], ["id"], "n"), [(i, i + 1) for i in range(3000)]
    )
