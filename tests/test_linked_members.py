"""Overlapping pages, steps between members, and similar names, against plain versions on hard cases. All rows are invented."""

import random
import unicodedata
from itertools import combinations

from socialframe import schemas
from socialframe.plans import feeds, members


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_names(spark):
    draw = random.Random(3)
    names = ["", " ", "a", "Zoë Park", unicodedata.normalize("NFD", "zoë  park"), "ZOE PARK ", None]
    for n in (3, 8, 37, 38, 39, 40, 41, 42, 43, 90):
        base = "".join(draw.choice("abcdeé ") for _ in range(n))
        for edits in (0, 1, 2, 2, 2, 3):
            name = list(base)
            for _ in range(edits):
                i = draw.randrange(len(name))
                name[i:i + draw.randint(0, 1)] = draw.choice([[], ["x"]])
            names.append("".join(name))
    people = [(i, n, "X", None if i % 17 == 16 else i % 2, "h") for i, n in enumerate(names * 2)]
    kept = [(i, members.compared_name(n), c) for i, n, _, c, _ in people if n is not None and c is not None]
    frame = spark.createDataFrame(people + people[:5], schemas.PEOPLE)
    for most in (0, 1, 2):
        want = sorted((i, j, d) for (i, a, c), (j, b, e) in combinations(kept, 2) if c == e and (d := distance(a, b)) <= most)
        assert sorted(map(tuple, members.possible_duplicate_members(frame, most).collect())) == want


def test_keys_of_similar_names_are_never_broadcast(spark):
    frame = spark.createDataFrame([(i, f"Invented Name {i}", "X", 1, "h") for i in range(30)], schemas.PEOPLE)
    plan = members.possible_duplicate_members(frame)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key" in plan


def test_page_suggestions_exchange_page_lists_only(spark):
    links = spark.createDataFrame([(i, i, i + 1, 1, "d") for i in range(30)], schemas.FRIENDSHIPS)
    visits = spark.createDataFrame([(i, i % 5, i, "view", None) for i in range(30)], schemas.ACCESSES)
    plan = feeds.page_suggestions_from_friends(links, visits)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Exchange shufflepartitionidpassthrough")]
