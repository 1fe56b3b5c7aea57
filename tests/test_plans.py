"""Plan checks over every named job: expressions stay in the JVM, and no
raw rows pass through a single-partition exchange (only small summaries,
already aggregated, may)."""

import os

import pytest

from riverbed.__main__ import available_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "MapInArrow")
# Jobs that run a user's own Python functions over Arrow batches.
USES_PANDAS = {"province_user_aggregate", "rolling_reduce_custom_fold"}
AGGREGATED = ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "TakeOrderedAndProject",
              "GlobalLimit", "LocalLimit")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_over_raw_rows(plan: str) -> list[str]:
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1:]:
            d = len(below) - len(below.lstrip(" :+-"))
            if d <= depth:
                break
            if any(a in below for a in AGGREGATED):
                break
            if "FileScan" in below or "Scan " in below:
                bad.append(line.strip())
                break
    return bad


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_plan(spark, data_root, name):
    df = available_jobs()[name](spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    if name not in USES_PANDAS:
        assert not [n for n in PYTHON_NODES if n in plan], plan
    assert not _single_partition_over_raw_rows(plan), plan


def test_detector_flags_a_global_window(spark, data_root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from riverbed.sources.tables import read_table
    ticks = read_table(spark, os.path.join(data_root, "sf0.001"), "word_ticks")
    naive = ticks.withColumn("rn", F.row_number().over(Window.orderBy("seq")))
    assert _single_partition_over_raw_rows(_plan(naive))
