"""The top-ten report: counting, ordering, name lookups, text and publishing.

The small tables here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from snaptally.plans import report

EVENTS = "eventId string, eventTime timestamp_ntz, eventProcessingTime timestamp_ntz, resourceId string, userId string, countryCode string"
RESOURCES = "resourceId string, resourceName string, categoryId string, providerId string, promotion boolean, createdAt timestamp_ntz"
CATEGORIES = "categoryId string, categoryName string"
D1 = dt.datetime(2024, 1, 1, 12, 0)
D2 = dt.datetime(2024, 1, 2, 12, 0)
C0 = dt.datetime(2023, 12, 31)


def ev(i, resource, stamp=D1, event_id="auto"):
    return (f"e{i}" if event_id == "auto" else event_id, stamp, stamp, resource, "u1", "ES")


def write_tables(spark, root, events, resources, categories):
    spark.createDataFrame(events, EVENTS).write.parquet(f"{root}/resource_events.parquet")
    spark.createDataFrame(resources, RESOURCES).write.parquet(f"{root}/resources.parquet")
    spark.createDataFrame(categories, CATEGORIES).write.parquet(f"{root}/categories.parquet")
    return root


@pytest.fixture()
def tables(spark, tmp_path):
    events = (
        [ev(i, "r1") for i in range(5)]
        + [ev(10 + i, "r2", D2) for i in range(3)]
        + [ev(20, "r2", D2, event_id=None)]  # null id: not counted
        + [ev(30, None), ev(31, "missing"), ev(32, "r1 ")]  # never paired
        # an event at 23:59 that arrived after midnight counts on the arrival day
        + [("late", dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2, 0, 1), "r3", "u", "ES")]
        + [ev(40, "r4")]
    )
    resources = [
        ("r1", "one|pipe", "a", "p", True, C0),
        ("r2", " two ", "b", "p", False, C0),
        ("r3", "three", None, "p", None, C0),
        ("r4", "four", "a", "p", None, C0),
    ]
    categories = [("a", "Alpha"), ("a", "Alpha"), ("b", None), ("z", "unused")]
    return write_tables(spark, str(tmp_path / "t"), events, resources, categories)


def test_report_rows_and_order(spark, tables):
    rows = report.top_resources_report(spark, tables, run_date="2024-02-01", out_dir=tables + "/out").collect()
    assert [tuple(r) for r in rows] == [
        (5, dt.date(2024, 2, 1), "a", "Alpha", "r1", "one|pipe"),
        (3, dt.date(2024, 2, 1), "b", None, "r2", " two "),
        (1, dt.date(2024, 2, 1), "a", "Alpha", "r4", "four"),  # counted on 2024-01-01
        (1, dt.date(2024, 2, 1), None, None, "r3", "three"),  # counted on 2024-01-02
    ]


def test_published_text_and_rerun(spark, tables):
    out = tables + "/out"
    report.top_resources_report(spark, tables, run_date="2024-02-01", out_dir=out)
    report.top_resources_report(spark, tables, run_date="2024-02-01", out_dir=out)
    files = list(Path(out, "2024-02-01.csv").glob("part-*"))
    text = "".join(f.read_text() for f in files)
    assert text == (
        "5|2024-02-01|a|Alpha|r1|one|pipe\n"
        "3|2024-02-01|b|None|r2| two \n"
        "1|2024-02-01|a|Alpha|r4|four\n"
        "1|2024-02-01|None|None|r3|three\n"
    )
    rendered = report.report_text(spark, tables, run_date="2024-02-01").first()
    assert rendered["file_name"] == "2024-02-01.csv"
    assert rendered["text"] == text.rstrip("\n")


def test_no_events_gives_empty_text(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "e"), [], [("r1", "x", "a", "p", True, C0)], [("a", "A")])
    rendered = report.report_text(spark, root, run_date="2024-02-01").first()
    assert rendered["text"] == ""


def test_ties_cut_in_declared_order(spark, tmp_path):
    events = [ev(i, f"r{i:02d}") for i in range(12)]
    resources = [(f"r{i:02d}", "n", "c", "p", True, C0) for i in range(12)]
    root = write_tables(spark, str(tmp_path / "ties"), events, resources, [("c", "C")])
    top = report.top_daily_resource_groups(spark, root).orderBy("rank").collect()
    assert [r["resourceId"] for r in top] == [f"r{i:02d}" for i in range(10)]
    assert [r["rank"] for r in top] == list(range(1, 11))


def test_duplicate_resource_rows_double_counts_and_fail_lookup(spark, tmp_path):
    events = [ev(i, "dup") for i in range(3)]
    resources = [("dup", "same", "c", "p", True, C0)] * 2
    root = write_tables(spark, str(tmp_path / "dup"), events, resources, [("c", "C")])
    counts = report.daily_resource_event_counts(spark, root).collect()
    assert [r["n"] for r in counts] == [6]
    with pytest.raises((Py4JJavaError, PySparkException)):
        report.report_text(spark, root, run_date="2024-02-01").collect()


def test_ambiguous_category_fails_only_when_kept(spark, tmp_path):
    events = [ev(i, "r1") for i in range(3)] + [ev(9, "r2")]
    resources = [("r1", "x", "good", "p", True, C0), ("r2", "y", "bad", "p", True, C0)]
    categories = [("good", "Good"), ("bad", "One"), ("bad", None)]
    root = write_tables(spark, str(tmp_path / "amb"), events, resources, categories)
    top1 = report.report_rows(
        *[spark.read.parquet(f"{root}/{t}.parquet") for t in ("resource_events", "resources", "categories")],
        run_date="2024-02-01", k=1,
    ).collect()
    assert top1[0]["categoryName"] == "Good"
    with pytest.raises((Py4JJavaError, PySparkException)):
        report.report_text(spark, root, run_date="2024-02-01").collect()


def test_flagship_plan_shape(spark, sf001):
    df = report.top_resources_report(spark, sf001, run_date="2024-02-01", out_dir=None)
    plan = df._jdf.queryExecution().executedPlan().toString()
    text = report.report_text(spark, sf001, run_date="2024-02-01")._jdf.queryExecution().executedPlan().toString()
    for p in (plan, text):
        assert "CartesianProduct" not in p
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    optimized = report.top_daily_resource_groups(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in optimized
    scan = report.daily_resource_event_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<eventId:string,eventProcessingTime:timestamp_ntz,resourceId:string>" in scan
