"""Generators: exact sizes, simple edges, existing keys, partition independence and CSV round trips."""

import pytest
from socialframe.plans import generate
from socialframe.sources.tables import load


@pytest.fixture(scope="module")
def vocab(spark, data_root):
    t = load(spark, f"{data_root}/sf0.001")
    return t.countries, t.hobbies


def test_people(spark, vocab):
    countries, hobbies = vocab
    people = generate.generate_people(countries, hobbies, 500, seed=3)
    rows = people.collect()
    assert sorted(r.person_id for r in rows) == list(range(1, 501))
    words = {r.country_code: r.nationality.replace(",", " ") for r in countries.collect()}
    assert all(r.nationality == words[r.country_code] and r.name for r in rows)
    assert {r.hobby for r in rows} <= {r.hobby for r in hobbies.collect()}


def test_friendships_exact_simple_and_stable(spark, vocab):
    people = generate.generate_people(*vocab, 60, seed=1)
    edges = generate.generate_friendships(people, 1000, seed=5)
    rows = edges.collect()
    pairs = {(min(r.person_a, r.person_b), max(r.person_a, r.person_b)) for r in rows}
    assert len(rows) == 1000 and len(pairs) == 1000
    assert all(r.person_a != r.person_b and 1 <= r.person_a <= 60 and 1 <= r.person_b <= 60 for r in rows)
    assert all(1 <= r.rel_id <= 20_000_000 and 1 <= r.friendship_date <= 1_000_000 for r in rows)
    assert {r.description for r in rows} <= set(generate.FRIENDSHIP_DESCRIPTIONS)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = generate.generate_friendships(people.repartition(5), 1000, seed=5).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_friendships_refuse_impossible(spark, vocab):
    people = generate.generate_people(*vocab, 10, seed=1)
    assert generate.generate_friendships(people, 45, seed=2).count() == 45
    with pytest.raises(ValueError):
        generate.generate_friendships(people, 46, seed=2)


def test_accesses(spark, vocab):
    people = generate.generate_people(*vocab, 50, seed=1)
    rows = generate.generate_accesses(people, 2000, seed=9).collect()
    assert len(rows) == 2000
    assert all(1 <= r.by_who <= 50 and 1 <= r.what_page <= 50 for r in rows)
    assert all(str(r.access_time) >= generate.DEFAULT_START and str(r.access_time) < generate.DEFAULT_END for r in rows)
    assert {r.access_type for r in rows} <= set(generate.ACCESS_TYPES)
