"""Hand-checked answers on the seven-member fixture."""

from collections import Counter

import pytest

from socialframe.plans import activity, friends, members
from tests import fixture


@pytest.fixture(scope="module")
def tables(spark):
    return fixture.frames(spark)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_people_by_nationality(tables):
    people, _, _ = tables
    assert rows(members.people_by_nationality(people, "NATION_7")) == Counter({("Ana Ray", "Chess"): 2})


def test_top_pages_ties_and_unknown_owner(tables):
    people, _, accesses = tables
    got = [tuple(r) for r in activity.top_pages(people, accesses, 10).orderBy("visits", "person_id").collect()]
    assert sorted(got, key=lambda r: (-r[3], r[0])) == [
        (2, "Bo Lind", "NATION_2", 3), (3, "Ana Ray", "NATION_7", 3),
        (1, "Ana Ray", "NATION_7", 1), (98, None, None, 1)]
    assert [r.person_id for r in activity.top_pages(people, accesses, 1).collect()] == [2]


def test_people_per_country(tables):
    people, _, _ = tables
    assert rows(members.people_per_country(people)) == Counter({(2, 2): 1, (7, 3): 1, (10, 2): 1})


def test_friend_counts_side_a_only(tables):
    people, edges, _ = tables
    assert rows(friends.friend_counts(people, edges)) == Counter({
        (1, "Ana Ray", 3): 1, (2, "Bo Lind", 1): 1, (3, "Ana Ray", 0): 1, (4, "Zoë Park", 1): 1,
        (5, "Eli Moss", 0): 1, (6, "Kit Vale", 0): 1, (7, "Ren Ito", 0): 1})


def test_visit_summaries(tables):
    people, _, accesses = tables
    by_page = rows(activity.visit_summary(people, accesses))
    by_id = rows(activity.visit_summary(people, accesses, distinct_on="access_id"))
    assert by_page[(1, "Ana Ray", 2, 4)] == 1 and by_id[(1, "Ana Ray", 3, 4)] == 1
    assert by_page[(4, "Zoë Park", 0, 0)] == 1 and by_page[(6, "Kit Vale", 1, 1)] == 1
    assert sum(by_page.values()) == 7


def test_visited_pages_includes_unknown_visitors(tables):
    people, _, accesses = tables
    got = {r.person_id: (list(r.pages), r.total_visits) for r in activity.visited_pages(people, accesses).collect()}
    assert got == {1: ([2, 3], 4), 2: ([3], 1), 3: ([3], 1), 4: ([], 0), 5: ([], 0), 6: ([98], 1),
                   7: ([], 0), 99: ([1], 1)}


def test_connected_non_visitors(tables):
    people, edges, accesses = tables
    assert rows(activity.connected_non_visitors(people, edges, accesses)) == Counter({(4, "Zoë Park"): 1})


def test_inactive_people_day_boundary(tables):
    people, _, accesses = tables
    got = {r.person_id for r in activity.inactive_people(people, accesses, fixture.AS_OF, 90).collect()}
    assert got == {2, 4, 5, 7}


def test_inactive_never_grows_with_days(tables):
    people, _, accesses = tables
    sizes = [activity.inactive_people(people, accesses, fixture.AS_OF, d).count() for d in (0, 30, 90, 91, 400)]
    assert sizes == sorted(sizes, reverse=True)


def test_degree_thresholds(tables):
    _, edges, _ = tables
    assert rows(friends.degree_above(edges, 1)) == Counter({(1, 4): 1, (2, 2): 1, (3, 2): 1, (5, 2): 1})
    assert rows(friends.degree_above_average(edges)) == Counter({(1, 4): 1})


def test_access_ages_truncate_toward_zero(spark):
    import datetime as dt

    from socialframe import schemas

    acc = spark.createDataFrame([
        (1, 1, 1, "v", dt.datetime(2024, 4, 30, 11, 0, 0)),   # 1 hour old
        (2, 1, 1, "v", dt.datetime(2024, 5, 1, 18, 0, 0)),    # 30 hours in the future
        (3, 1, 1, "v", dt.datetime(2024, 4, 28, 12, 0, 0)),   # exactly 2 days
        (4, 1, 1, "v", None)], schemas.ACCESSES)
    got = {r.access_id: r.age_days for r in activity.access_ages(acc, fixture.AS_OF).collect()}
    assert got == {1: 0, 2: -1, 3: 2}


def test_empty_tables(spark):
    from socialframe import schemas

    people = spark.createDataFrame(fixture.PEOPLE, schemas.PEOPLE)
    no_edges = spark.createDataFrame([], schemas.FRIENDSHIPS)
    no_visits = spark.createDataFrame([], schemas.ACCESSES)
    assert {r.n_friends for r in friends.friend_counts(people, no_edges).collect()} == {0}
    assert friends.degree_above_average(no_edges).count() == 0
    assert activity.top_pages(people, no_visits).count() == 0
    assert activity.inactive_people(people, no_visits, fixture.AS_OF).count() == 7


def test_as_of_defaults_to_now(spark, tables):
    import datetime as dt

    from socialframe import schemas

    people, _, _ = tables
    yesterday = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(days=1)
    accesses = spark.createDataFrame([(1, 6, 1, "view", yesterday), (2, 2, 1, "view", dt.datetime(2020, 1, 1))],
                                     schemas.ACCESSES)
    assert {r.person_id for r in activity.inactive_people(people, accesses).collect()} == {1, 2, 3, 4, 5, 7}
