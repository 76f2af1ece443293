"""Ranked search against plain scoring of every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from socialframe.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, queries, k):
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(queries):
        scores = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n_docs // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in terms(text) if t in c), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_words,query_bytes", [(1 << 22, 1 << 23), (300, 40)])
def test_search_matches_plain_scoring(spark, monkeypatch, shard_words, query_bytes):
    rng = random.Random(8)
    vocabulary = ["the"] * 30 + ["of", "Of", "ÄRGER", "x1", "näh"] * 4 + [f"w{i}" for i in range(60)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    texts = [text(rng.choice([1, 5, 40, 200])) for _ in range(400)]
    texts += [None, "", "?!", "the", "the", texts[3], texts[3], "w1 " * 3000, text(20_000)]
    docs = list(enumerate(texts)) + [(3, texts[3])]
    queries = [(i, text(n)) for i, n in enumerate([1, 2, 5, 20, 20, 60])] + [(7, None), (8, ""), (9, "unheard"), (10, "w1"), (10, "w2"), (11, "the"), (12, texts[3])]
    queries += [queries[2]]
    monkeypatch.setattr(ranked_search, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    rows = spark.createDataFrame([(i, t, 1, "clash") for i, t in docs] + [(None, "w1", 1, "")], "doc_id bigint, text string, score int, terms string")
    asked = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id bigint, text string, doc_id int")
    index = ranked_search.index_documents(rows.repartition(3)).cache()
    got = sorted(map(tuple, ranked_search.search(index, asked).collect()))
    assert got == plain_search(docs, [q for q in queries if q[1] is not None], 10)
    assert ranked_search.search(index, asked.where("false")).collect() == []
    assert ranked_search.search(index.where("false"), asked).collect() == []


def test_reading_stops_before_the_lists_end():
    random_ = np.random.default_rng(1)
    docs = 100_000
    lists = []
    for i in range(5):
        adds = np.sort(random_.pareto(1.2, docs) * 1000).astype(np.int64)[::-1]
        order = random_.permutation(docs)
        order = np.r_[np.arange(10), order[order >= 10]]  # the same ten lead every list
        lists.append((order, adds))
    found, score, read = ranked_search.best_scores(lists, docs, 10, 1)
    assert sorted(found) == list(range(10)) and read < docs
    assert (score == sum(a[np.argsort(d)][found] for d, a in lists)).all()
