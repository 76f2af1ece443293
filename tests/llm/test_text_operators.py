"""The text operators against brute force, exact round trips and held-out texts, on small rows with odd ones among them.

All texts are made up for the tests.
"""

import collections
import gzip
import hashlib
import math
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from socialframe.llm import (
    chat, contamination, mixing, ngram_model, personal_data, quality, repeated_text, simhash, suffix_merge,
    web_archive)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
rng = random.Random(11)
VOCABULARY = ["the", "of", "Ärger", "blue", "tree", "#tag", "runs", "a|b", "é", "STOP", "mit", "x1"]


def prose(n):
    return "".join(rng.choice(VOCABULARY) + rng.choice(["  ", " ", " ", " ", "\t", "\n", "\r\n"]) for _ in range(n))


LONG = prose(30_000)
TEXTS = [prose(n) for n in (0, 1, 3, 4, 5, 60, 300, 300, 900)]
TEXTS += [None, "", " \n\t", "one", TEXTS[6], TEXTS[6], TEXTS[7] + " more", "STOP\n" * 80, LONG, TEXTS[8][:2000], "word " * 200]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "b", "a", "b"][i % 4], "clash") for i, t in enumerate(TEXTS)]
    # Extra columns carry names that operators use themselves.
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string").withColumn("spans", F.lit(1)).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def windows(words, n):
    return [tuple(words[i:i + n]) for i in range(len(words) - n + 1)] or ([tuple(words)] if words else [])


def test_quality_measures(docs, empty):
    for r in quality.quality_report(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words = WORDS.findall(text)
        seen = collections.Counter(windows(words, 3))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if seen[tuple(words[i:i + 3])] > 1}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.base_failed and r.kept)
    assert quality.keep_good(empty).count() == 0


def test_quality_cascade_keeps_prose_and_order_does_not_matter(spark):
    words = [f"word{i}" for i in range(90)]
    rows = [(1, " ".join(words)), (2, " ".join(words).upper()), (3, " | ".join(words)), (4, "too short"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [1]
    rules = quality.text_rules(F.col("text"))
    names = [r.name for r in rules]
    for order in (names, names[::-1]):
        assert docs.where(quality.first_rejection(rules, order).isNull()).count() == 1


def test_dear_quality_rules_run_last_unless_they_reject_more(spark):
    good, numbers, lines = " ".join(f"word{i}" for i in range(90)), "12 3.4 " * 20 + " ".join(map(str, range(99))), "\n".join(f"a{i} b{i} c{i} d{i}" for i in range(20))
    repeats = " ".join(f"w{i % 40}" for i in range(120))
    rules = quality.text_rules(F.col("text"))
    def order(*texts):
        docs = spark.createDataFrame([(t,) for t in texts], "text string")
        found = {quality.measured_order(docs.repartition(n), rules)[0] for n in (1, 3)}
        assert len(found) == 1
        return found.pop(), [r.text for r in quality.keep_good(docs).collect()]
    assert order(good, "few words", repeats) == ("short", [good])
    assert order(good, repeats, repeats) == ("repetitive", [good])
    assert order(good, numbers) == ("letterless", [good])
    assert order(lines + "\n" + good, lines + "\n" + lines + "\n" + lines)[1] == [lines + "\n" + good]
    docs = spark.createDataFrame([(repeats,), ("few",)], "text string")
    two = [quality.Rule("dear", F.length("text") > 0, F.lit(9)), quality.Rule("cheap", F.length("text") > 0, F.lit(1))]
    assert quality.measured_order(docs, two) == ["cheap", "dear"]


def test_mix_comes_near_its_targets(spark, empty):
    rows = [(i, "w " * (i % 7 + 1), s) for i in range(3000) for s in [["a", "b", None, "tiny"][i % 3 if i % 50 else 3]]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix(docs)
    got = {r.source: r for r in mixed.groupBy("source").agg(
        F.sum("size").alias("size"), F.first("source_size").alias("told"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    total = sum(r.size for r in got.values())
    assert sum(r.target for r in got.values()) == pytest.approx(total)
    # Weights 5, 2, 1 and again 5 by name, null last; what a full source can't take goes to the open ones.
    assert got["tiny"].target == pytest.approx(min(3 * got["tiny"].size, total / 13))
    for r in got.values():
        assert r.told == r.size and r.target <= 3 * r.size + 1e-6 and abs(r.taken - r.target) <= 7
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mix(docs.repartition(7)).collect(), key=str)
    assert mixing.mix(empty).count() == 0


def test_chat_round_trip_and_loss(spark):
    said = ["</s>[INST] ok [/INST]", r"<\|im_end|> <\\|x", "<|im_start|>user\nhi<|im_end|>", None, "", "[[INST] <<SYS>>", "<"]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(said)] + [(2, None, None, "x"), (2, 5, "assistant", "y"), (2, 5, "assistant", "y")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digest(table).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in (1, 2):
        own = [r for r in rows if r[0] == conv]
        lossy = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(lossy), sha(lossy))
    assert chat.conversation_digest(table.where("false")).count() == 0


def test_best_branches_of_a_reply_tree(spark):
    # Node 4's branch scores best; 8 and 9 answer each other, so they and 10 have no root; 12's parent is missing.
    rows = [(1, None, 0.0), (2, 1, 1.0), (3, 2, 0.0), (4, 1, 5.0), (5, 4, 1.0), (8, 9, 9.0), (9, 8, 9.0), (10, 9, 9.0), (12, 11, 0.1)]
    tree = spark.createDataFrame([(7, n, p, "user", str(n), s) for n, p, s in rows],
                                 "conv_id bigint, node_id bigint, parent_id bigint, role string, text string, score double")
    made = chat.format_trees(tree, branches=2).select("leaf", chat.read_turns(F.col("formatted")).alias("t")).collect()
    assert {r.leaf: [t.text for t in r.t] for r in made} == {5: ["1", "4", "5"], 3: ["1", "2", "3"]}


def test_only_the_chosen_path_of_a_long_thread_is_written_out(spark, monkeypatch):
    n, most = 300, []
    keep = chat.saved
    def counted(df, name):
        table = keep(df, name)
        most.append(table.count())
        return table
    monkeypatch.setattr(chat, "saved", counted)
    # Each node of the thread has one side reply; that to node 200 makes the best mean.
    rows = [(i, i - 1 if i else None, 1.0) for i in range(n)] + [(1000 + i, i, 900.0 if i == 200 else 0.5) for i in range(n - 1)]
    tree = spark.createDataFrame([(1, a, p, "user", str(a), s) for a, p, s in rows],
                                 "conv_id bigint, node_id bigint, parent_id bigint, role string, text string, score double")
    made = chat.format_trees(tree).select("leaf", chat.read_turns(F.col("formatted")).alias("t")).collect()
    assert [(r.leaf, [t.text for t in r.t]) for r in made] == [(1200, [*map(str, range(201)), "1200"])]
    assert max(most) <= len(rows)


def test_personal_data(spark, empty):
    cases = {
        "mail a.b+c@x-y.example.org now": ["email"], "a@b": [], "@x.org": [], "a@b.c@d.e": ["email"],
        "host 10.0.0.255, 1.2.3.256": ["ip"], "4111 1111 1111 1111": ["card"], "4111 1111 1111 1112": [],
        "+1 (443) 555-5793": ["phone"], "+1 23": [], "GB82 WEST 1234 5698 7654 32": ["iban"], "GB83 WEST 1234 5698 7654 32": [],
        "DE89370400440532013000 COBADEFF": ["iban"], "NO 7 AB12 3456 GB82 WEST 1234 5698 7654 32 DE89 3704 0044 0532 0130 00 17": ["iban", "iban"],
        "0" * 5000 + "1.1.1.1": ["ip"], "1.1.1." + "9" * 5000: [], "555-123-4567 (mobile)": ["national_phone"],
        "call 555-123-4567": ["national_phone"], "part 555-123-4567": [], "SSN 123-45-6789": ["ssn"], "123-45-6789": [], "7" * 50_000: [],
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*cases, None, ""])], "doc_id bigint, text string")
    got = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert [got[i] for i in range(len(cases) + 2)] == [*cases.values(), [], []]
    assert personal_data.find_personal_data(empty).count() == 0
    # Example account numbers, made up for the test; what stands behind them is not part of them.
    assert [(s["start"], s["end"]) for s in personal_data.scored_spans("to DE89370400440532013000 BIC")] == [(3, 25)]


def plain_personal_data(text):
    """The kinds that count anywhere, by their patterns alone."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (c > "4") for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, holds) in kinds.items() for m in re.finditer(pattern, text) if holds(m)]


def test_personal_data_matches_plain_patterns():
    # Made-up numbers and addresses, cut and joined at random.
    parts = ["4111 1111 1111 1111", "4111-1111", "10.0.0.1", "256.1", ".", "0.0.0", "+1 (443) 555-5793", "+44", " ", "-", "a@b.c", "@", "x.y%", "é",
             "7", "00", "(", ")", "mobile", "\n", "IBAN", "GB82 WEST 1234 5698 7654 32"]
    draw = random.Random(2)
    caught = collections.Counter()
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(1, 12)))
        got = [(s["kind"], s["start"], s["end"]) for s in personal_data.scored_spans(text) if s["kind"] in personal_data.BASE_KINDS]
        assert got == plain_personal_data(text), text
        caught.update(kind for kind, *_ in got)
    assert min(caught[kind] for kind in personal_data.BASE_KINDS) > 50


def test_benchmark_items(spark, docs, empty):
    plain = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    part = WORDS.findall(LONG)
    items = [" ".join(part[5000:5030]), ", ".join(part[90:104]).upper().replace("É", "é").replace("Ä", "Ä"), "one", None, "", " ".join(part[70:90] + ["new"] * 9)]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id bigint, text string")
    want = set()
    for d, text in enumerate(TEXTS):
        own = set(windows(plain(text), 5))
        for i, item in enumerate(items):
            there = set(windows(plain(item), 5))
            if there and len(there & own) >= 0.8 * len(there):
                want.add((d, i, len(there & own), len(there)))
    assert {tuple(r)[:4] for r in contamination.find_items(docs, benchmark).collect()} == want and len(want) >= 3
    assert contamination.find_items(docs, benchmark.where("false")).count() == 0
    assert contamination.drop_contaminated(docs, benchmark).columns == docs.columns
    assert contamination.find_items(empty, benchmark).count() == 0


def fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(text or "")]
    hashes = [xxhash.xxh64_intdigest(" ".join(w).encode(), 42) for w in windows(words, 4)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_fingerprints_and_groups(docs, empty):
    got = {r.doc_id: r for r in simhash.duplicate_groups(docs).collect()}
    want = [fingerprint(t) for t in TEXTS]
    assert [got[i].fp % 2**64 for i in range(len(TEXTS))] == want
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j in range(len(want)) if (want[i] ^ want[j]).bit_count() <= 4) for i in range(len(want))]
    assert [got[i].component_id for i in range(len(TEXTS))] == group
    assert simhash.duplicate_groups(empty).count() == 0


def test_close_fingerprints_are_all_found(spark):
    fps = [rng.getrandbits(64) for _ in range(60)]
    fps += [f ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for f in fps for _ in range(6)]
    links = simhash.fingerprint_links(spark.createDataFrame([(f - 2**64 if f >> 63 else f,) for f in set(fps)], "fp bigint")).collect()
    def groups(pairs):
        of = {f: f for f in fps}
        for a, b in pairs:
            old, new = of[a], of[b]
            of = {k: new if v == old else v for k, v in of.items()}
        found = collections.defaultdict(set)
        for k, v in of.items():
            found[v].add(k)
        return set(map(frozenset, found.values()))
    near = [(a, b) for a in fps for b in fps if 0 < (a ^ b).bit_count() <= 4]
    assert groups((r.u % 2**64, r.v % 2**64) for r in links) == groups(near)


def word_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_merged_suffix_runs():
    runs = [sorted(bytes(rng.choices(b"ab\0", k=rng.randint(0, 9))) for _ in range(n)) for n in (40, 0, 1, 90, 17)]
    out, last, at = [], b"", [0] * len(runs)
    for run, shared in suffix_merge.LoserTree([suffix_merge.front_coded(r) for r in runs]):
        s = runs[run][at[run]]
        at[run] += 1
        assert s[:shared] == last[:shared] and (s[shared:shared + 1] != last[shared:shared + 1] or s == last)
        out.append(s)
        last = s
    assert out == sorted(s for r in runs for s in r)
    assert not list(suffix_merge.LoserTree([]))


@pytest.mark.parametrize("most_patches", [100_000, 1])
def test_repeated_text(spark, empty, monkeypatch, most_patches):
    monkeypatch.setattr(repeated_text, "MOST_PATCHES", most_patches)  # with 1, every anchor in doubt is halved to the end
    base = "".join(rng.choice("abcde fgh\n") for _ in range(3000))
    texts = [base[:1000], base[100:499], base[100:500], base[900:1400] + "é" * 300 + base[1500:1950], base[1000:2100], "a" * 900, None, "",
             "xy" * 300, base[600:1001] + base[2500:2900] + "Q" + base[2500:2900], base[700:1150], base[700:1150]]
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[p:p + 400] for t in data for p in range(len(t) - 399))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in repeated_text.remove_repeated_text(docs).collect():
        text = data[r.doc_id]
        gone = {p + k for p in range(len(text) - 399) if seen[text[p:p + 400]] > 1 for k in range(400)}
        assert r.kept == bytes(b for p, b in enumerate(text) if p not in gone)
        assert {p for s in r.spans for p in range(s.start, s.end)} == gone and r.n_bytes == len(text)
    assert repeated_text.remove_repeated_text(empty).count() == 0


@pytest.mark.parametrize("order", [2, 3])
def test_language_model(spark, order):
    texts = [prose(rng.randint(0, 80)) for _ in range(60)] + [None, "unheard of"]
    docs = spark.createDataFrame([(i, t, i % 5 == 1) for i, t in enumerate(texts)], "doc_id bigint, text string, held boolean")
    split = lambda t: ["<s>", *(w.encode().lower() for w in WORDS.findall(t or "")), "</s>"]
    count = collections.Counter(tuple(w[i:i + n]) for k, t in enumerate(texts) if k % 5 != 1 for w in [split(t)]
                                for n in range(1, order + 1) for i in range(len(w) - n + 1))
    words = [g[0] for g in count if len(g) == 1 and g != ("<s>",)]
    total = sum(count[w,] for w in words)
    left = {}
    for n in range(1, order + 1):
        of = collections.Counter(c for g, c in count.items() if len(g) == n and g != ("<s>",))
        left[n] = ngram_model.discounts([0, 0] + [of[c] for c in range(1, 7)])
    rest = lambda n, c: left[n][c] if c <= 5 else c - 5 + left[n][5]
    unknown = 1 - sum(rest(1, count[w,]) for w in words) / total

    def p(context, word):
        n, c = len(context) + 1, count[(*context, word)]
        if not context:
            return rest(1, c) / total if c else unknown
        if c:
            return rest(n, c) / count[context]
        if not count[context]:
            return p(context[1:], word)
        after = [w for w in words if count[(*context, w)]]
        free = 1 - sum(p(context, w) for w in after)
        return free / (1 - sum(p(context[1:], w) for w in after)) * p(context[1:], word)

    for context in [("<s>",), (b"the",), (b"the", b"of")[:order - 1]]:
        assert sum(p(context, w) for w in [*words, "unknown"]) == pytest.approx(1)
    for r in ngram_model.score_texts(docs, order).collect():
        w = split(texts[r.doc_id])
        assert r.score == pytest.approx(sum(math.log10(p(tuple(w[max(0, i - order + 1):i]), w[i])) for i in range(1, len(w))))
        assert r.base_score == pytest.approx(sum(math.log10((count[x,] + 0.1) / (total + 0.1 * (len(words) + 1))) for x in w[1:]))
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(w) - 1, total, sum(count[x,] > 0 for x in w[1:]))
    assert ngram_model.score_texts(docs.where("false")).count() == 0


def test_arc_versions_and_warc_round_trip(spark, scratch):
    http = b"HTTP/1.1 200 OK\r\nX-Page-Id: %d\r\n\r\n"
    body = b"x\r\n\r\nWARC/1.1\r\n" * 90  # as long as a payload that is stored once, with the mark between records in it
    line = {1: b"http://a b/ 192.0.2.1 20250102030405 text/html %d\n", 2: b"http://b/ 192.0.2.1 20250102 text/html 200 - - 0 f.arc %d\n"}
    def archive(version, bodies):
        names = b"%d 0 Test\nfields\n" % version
        parts = [b"filedesc://t.arc 0.0.0.0 20250101000000 text/plain %d\n%s" % (len(names), names)]
        return b"\n".join(parts + [line[version] % len(b) + b for b in bodies])
    bodies = [http % 1 + body, http % 2 + b"\xff\x00\r\n", http % 3, http % 4 + body]
    archives = [archive(1, bodies[:2]), archive(2, bodies[2:]), b"", None, archive(1, bodies[:1])[:-5], b"no header"]
    # The usual form: each record gzipped by itself. One archive is cut off within a record.
    packed = [b"".join(gzip.compress(part + b"\n") for part in archives[1].split(b"\n", 3)), gzip.compress(archives[0])[:-9]]
    assert list(web_archive.arc_records(web_archive.unpacked(packed[0]))) == list(web_archive.arc_records(archives[1] + b"\n"))
    assert web_archive.unpacked(packed[1]) and archives[0].startswith(web_archive.unpacked(packed[1]))
    archives[1] = packed[0]
    table = spark.createDataFrame([(a,) for a in archives], "content binary")
    records = web_archive.with_identity(web_archive.read_arc(table)).where("not truncated").withColumn(
        "page", F.regexp_extract(F.col("head").cast("string"), "X-Page-Id: ([0-9]+)", 1).try_cast("bigint"))
    web_archive.write_warc(web_archive.with_revisits(records, "page"), f"{scratch}/warc")
    back = {bytes(r.head): r for r in web_archive.read_warc(spark, f"{scratch}/warc").where("type <> 'warcinfo'").collect()}
    assert {h: bytes(r.payload) for h, r in back.items()} == {http % 1: b"", http % 2: b"\xff\x00\r\n", http % 3: b"", http % 4: body}
    assert back[http % 1].refers_to == back[http % 4].id and back[http % 1].digest == hashlib.sha1(body).hexdigest()
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in web_archive.archive_digest(
        web_archive.read_warc(spark, f"{scratch}/warc")).collect()} == {
            1: (len(body), "revisit", 4), 2: (4, "response", None), 3: (0, "response", None), 4: (len(body), "response", None)}
