"""Visitors who turn up together, and the stored member report, on hard cases. All rows are invented."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from socialframe import schemas
from socialframe.plans import activity, member_report


def test_report_does_not_depend_on_how_files_arrive(spark, scratch):
    at = dt.datetime(2025, 1, 1)
    people = spark.createDataFrame([(1, "A", "X", 1, "h"), (1, "B", None, 1, "h"), (2, None, "X", 1, "h")], schemas.PEOPLE)
    friendships = spark.createDataFrame([(1, 1, 2, 5, "d"), (2, 2, 1, 5, "d"), (3, 3, 3, 5, "d")], schemas.FRIENDSHIPS)
    accesses = spark.createDataFrame([(1, 1, 2, "view", at), (2, 1, 2, "view", None), (3, None, 2, "view", at), (4, 4, 1, "view", at)], schemas.ACCESSES)
    files = {
        "incoming/people/2025-01-02/a.csv": ["1,C,X,1,h", "4,E,X,1,h", "bad"],
        "incoming/people/2025-01-03/a.csv": ["1,D,X,1,h"],
        "incoming/friendships/2025-01-02/a.csv": ["4,2,1,5,d", "5,4,1,5,d"],
        "incoming/accesses/2025-01-02/a.csv": ["5,1,2,view,2025-01-05 00:00:00", "6,1,3,view,never", "6,4,1,view,2024-01-05 00:00:00"],
    }
    names = list(files)
    want = [(1, "D", 2, 2, 4, dt.datetime(2025, 1, 5)), (2, None, 1, 0, 0, None), (4, "E", 1, 1, 2, at)]
    for number, order in enumerate(([names], [names[1:2], names[3:], names[:3], names])):
        path = f"{scratch}/{number}"
        for some in order:
            member_report.start_member_report(people, friendships, accesses, path)
            rows = [(name, i, text) for name in some for i, text in enumerate(files[name], 1)]
            member_report.add_landed_files(spark.createDataFrame(rows, schemas.LANDING_LINES), path)
            # An update that stopped before its report was complete.
            spark.createDataFrame([(9, 1)], "u bigint, v bigint").write.parquet(f"{path}/edition-00000009-{len(some)}/links", mode="append")
        assert sorted(map(tuple, member_report.read_member_report(spark, path).collect())) == want
        assert member_report.read_rejects(spark, path).count() == 1


def test_daily_counts_never_multiply_visits(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [(1, 1, 2, "view", at), (1, 1, 2, "view", at), (2, None, 3, "view", at), (3, None, None, "view", at + dt.timedelta(days=1)), (4, 1, 2, "view", None)]
    counts = activity.daily_access_counts(spark.createDataFrame(rows, "access_id long, by_who long, what_page long, access_type string, access_time timestamp"))
    assert sorted(map(tuple, counts.collect())) == [(at.date(), 3, 1, 2), (at.date() + dt.timedelta(days=1), 1, 0, 0)]
    assert "Expand" not in counts._jdf.queryExecution().executedPlan().toString()
