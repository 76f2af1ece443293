"""Stored tables fed from landed files: repeats, restarts and late files change nothing they shouldn't. All rows are invented."""

import datetime as dt

import pytest

from socialframe import schemas
from socialframe.plans import landing


def lines(spark, files):
    rows = [(name, i, text) for name, texts in files.items() for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, schemas.LANDING_LINES)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_member_history_does_not_depend_on_how_files_arrive(spark, scratch):
    people = spark.createDataFrame([(1, "A", "X", 1, "h"), (2, None, None, None, None)], schemas.PEOPLE)
    files = {
        "incoming/people/2025-01-02/a.csv": ["1,A,X,1,h", "1,B,X,1,h", "3,C,X,1,h", "bad"],
        "incoming/people/2025-01-03/a.csv": ["1,A,X,1,h", "3,C,X,1,h"],
        "incoming/people/2025-01-04/a.csv": ["1,A,X,1,h", "2,D,X,2,h"],
    }
    day = lambda d: dt.date(2025, 1, d)
    want = sorted([
        (1, 1, "A", "X", 1, "h", None, day(2), False), (1, 2, "B", "X", 1, "h", day(2), day(3), False),
        (1, 3, "A", "X", 1, "h", day(3), None, True), (2, 1, None, None, None, None, None, day(4), False),
        (2, 2, "D", "X", 2, "h", day(4), None, True), (3, 1, "C", "X", 1, "h", day(2), None, True)], key=repr)
    names = list(files)
    for number, order in enumerate(([names], [names[2:], names[:1], names[1:], names])):
        path = f"{scratch}/{number}"
        for some in order:
            landing.apply_people_files(people, lines(spark, {n: files[n] for n in some}), path)
        assert rows(landing.read_member_history(spark, path)) == want
        assert spark.read.parquet(f"{path}/rejects").count() == 1
        newest = spark.read.parquet(f"{path}/current").selectExpr("max(edition)").first()[0]
        assert spark.read.parquet(f"{path}/current/edition={newest}").count() == 3


def test_links_are_accepted_once(spark, scratch):
    people = spark.createDataFrame([(i, "n", "X", 1, "h") for i in (1, 2, 3)], schemas.PEOPLE)
    friendships = spark.createDataFrame([(9, 2, 1, 5, "d")], schemas.FRIENDSHIPS)
    first = lines(spark, {"incoming/friendships/2025-01-01/a.csv": ["1,1,2,3,d", "2,3,1,3,d", "3,1,3,3,d", "4,7,7,3,d", "5,1,8,3,d", "6,2,3,x,d"]})
    second = lines(spark, {"incoming/friendships/2025-01-02/a.csv": ["7,1,3,3,d", "8,2,3,3,d"]})
    for some in (first, first, second, second):
        landing.apply_friendship_files(people, friendships, some, scratch)
    got = {r.rel_id: r.outcome for r in spark.read.parquet(f"{scratch}/links").collect()}
    assert got == {1: "known_pair", 2: "accepted", 3: "known_pair", 4: "self_link", 5: "unknown_member", 7: "known_pair", 8: "accepted"}
    assert spark.read.parquet(f"{scratch}/links").count() == 7
    assert sorted(r.rel_id for r in landing.read_friendships(friendships, scratch).collect()) == [2, 8, 9]


def test_day_log_adds_only_new_rows_and_reads_only_its_days(spark, scratch):
    at = lambda d, h=0: dt.datetime(2025, 1, d, h)
    old = [(1, 1, 2, "view", at(1)), (1, 1, 2, "view", at(1)), (2, None, 2, None, None), (3, 1, 2, "view", at(2, 23))]
    new = [*old, (3, 1, 2, "View", at(2, 23)), (4, 1, 2, "view", at(3)), (5, 1, 2, "view", None)]
    path = f"{scratch}/log"
    frame = lambda some: spark.createDataFrame(some, schemas.ACCESSES)
    landing.add_to_day_log(frame(old), path)
    files = set(spark.read.parquet(path).inputFiles())
    for _ in range(2):
        landing.add_to_day_log(frame(new), path)
    log = landing.read_day_log(spark, path)
    assert rows(log) == sorted([(r[4] and r[4].date(), *r) for r in set(new)], key=repr)
    after = set(log.inputFiles())
    assert files < after and not any("access_day=2025-01-01" in f for f in after - files)
    plan = log.where("access_day = date'2025-01-02'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(access_day" in plan and plan.count("access_day") > 1


@pytest.mark.parametrize("known", [True, False])
def test_empty_deliveries(spark, scratch, known):
    people = spark.createDataFrame([(1, "A", "X", 1, "h")] if known else [], schemas.PEOPLE)
    landing.apply_people_files(people, spark.createDataFrame([], schemas.LANDING_LINES), scratch)
    assert landing.read_member_history(spark, scratch).count() == known
