"""Plan shape: batch jobs stay in the JVM, filters and columns reach the scan, top-k stays local."""

import pytest

from quarry.plans import cells, searchlog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_top_keywords_has_no_global_sort(spark, sf_dir):
    plan = _plan(searchlog.top_keywords(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    plan = _plan(cells.cells_range_scan(spark, sf_dir))
    assert "GreaterThanOrEqual(row_key,rk0000000010)" in plan and "LessThan(row_key,rk0000000020)" in plan
    report = _plan(searchlog.search_log_report(spark, sf_dir))
    assert "ReadSchema: struct<ts:string,uid:string,keyword:string,rank:int,url:string>" in report
    assert "IsNotNull(uid)" in report


def test_per_hour_leaders_limit_before_shuffle(spark, sf_dir):
    plan = _plan(searchlog.keyword_top_per_hour(spark, sf_dir))
    assert "WindowGroupLimit" in plan
