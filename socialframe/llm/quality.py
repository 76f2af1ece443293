"""Quality rules for documents, evaluated as a short-circuit cascade.

Every rule is a boolean expression that is true for documents to reject. On a
sample, each rule's work and rejections are added up; the rules then run in
order of rejections per work, and a document stops at the first one that
rejects it. The order changes the running time, never the verdict.

Work is counted in characters read, not timed: on a sample, a timing is mostly
that of starting a job, and would give another order each time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.llm.common import documents, let, word_array

#: Symbols that stand for markup or keyword lists when they are frequent.
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for documents that the rule throws out; ``passes`` tells how often it goes through a text."""

    name: str
    rejects: Column
    passes: Column


def word_chars(text: Column) -> Column:
    """Code points of ``text`` that belong to words."""
    return F.length(F.array_join(word_array(text), "")).cast("bigint")


def symbol_count(text: Column) -> Column:
    """How many characters of ``text`` are in ``SYMBOLS``."""
    t = F.coalesce(text, F.lit(""))
    return (F.length(t) - F.length(F.regexp_replace(t, SYMBOLS, ""))).cast("bigint")


def duplicate_lines(text: Column) -> Column:
    """Lines with at least one word that equal an earlier line of the same text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more, the first occurrence included.

    Windows are compared by 64-bit hash. Texts without a repeated window,
    which are most, stop after one distinct count; the others sort their
    windows to find the repeated ones, so long texts cost n log n.
    """
    def windows(w: Column) -> Column:
        return F.when(F.size(w) < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - 3, F.lit(0))),
            lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))

    def covered(h: Column) -> Column:
        by_hash = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        places = let(by_hash, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: (F.get(s, i - 1)["h"].eqNullSafe(x["h"]))
                     | (F.get(s, i + 1)["h"].eqNullSafe(x["h"]))),
            lambda x: x["i"])))
        # Windows start at increasing places, and each adds the words that the last one didn't cover.
        return F.aggregate(
            places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")),
            lambda a: a["n"])

    return let(let(words, windows), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
               .otherwise(covered(h))).cast("bigint")


def base_rules(n_words: Column, n_repeat_words: Column) -> list[Rule]:
    """Too few words to judge, or more than half of the words in repeated windows."""
    # Each word is hashed in three windows, and the windows may be sorted.
    sorting = 4 + F.log2(F.greatest(n_words, F.lit(1)))
    return [Rule("short", n_words < 50, F.lit(1)), Rule("repetitive", 100 * n_repeat_words > 50 * n_words, sorting)]


def style_rules(text: Column, words: Column, n_symbols: Column, n_dup_lines: Column) -> list[Rule]:
    """What is no prose: a symbol for every tenth word, more capitals than small letters, most words
    without a letter, or most lines repeated.
    """
    t = F.coalesce(text, F.lit(""))
    capitals = F.length(t) - F.length(F.regexp_replace(t, r"\p{Lu}+", ""))
    small = F.length(t) - F.length(F.regexp_replace(t, r"\p{Ll}+", ""))
    letterless = F.size(F.filter(words, lambda w: ~w.rlike(r"\p{L}")))
    return [Rule("symbols", 10 * n_symbols > F.size(words), F.lit(2)), Rule("capitals", capitals > small, F.lit(2)),
            Rule("letterless", 2 * letterless > F.size(words), F.lit(3)),
            Rule("repeated lines", 2 * n_dup_lines > F.size(F.split(t, "\n")), F.lit(3))]


def text_rules(text: Column) -> list[Rule]:
    """All rules as expressions over the text alone, so that a rule not reached costs nothing."""
    n = F.size(word_array(text))
    short, repetitive = base_rules(n, F.lit(0))
    repeats = let(word_array(text), lambda w: 100 * repeated_words(w) > 50 * F.size(w))
    return [short, Rule(repetitive.name, repeats, repetitive.passes), *style_rules(text, word_array(text), symbol_count(text), duplicate_lines(text))]


def measured_order(docs: DataFrame, rules: list[Rule], sample_rows: int = 2000) -> list[str]:
    """Names of ``rules`` by rejections per work on the first ``sample_rows`` documents that Spark comes by.

    Only as many parts of the input are read as hold that many. Equal rules keep their order.
    """
    chars = F.length(F.coalesce("text", F.lit(""))) + 1
    seen = docs.select(*(F.struct(r.rejects.cast("int"), (chars * r.passes).cast("double")) for r in rules)).limit(sample_rows).collect()
    rate = {r.name: sum(s[i][0] for s in seen) / max(sum(s[i][1] for s in seen), 1.0) for i, r in enumerate(rules)}
    return sorted(rate, key=lambda name: -rate[name])


def first_rejection(rules: list[Rule], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects, or null; later rules are not evaluated."""
    by_name = {r.name: r.rejects for r in rules}
    verdict = F.when(by_name[order[0]], F.lit(order[0]))
    for name in order[1:]:
        verdict = verdict.when(by_name[name], F.lit(name))
    return verdict


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (any columns, with ``text``) that no rule rejects.

    A null or blank text has no words and is rejected as short. Repeated rows
    are judged alike. An empty table gives an empty table.
    """
    rules = text_rules(F.col("text"))
    return docs.where(first_rejection(rules, measured_order(docs.select("text"), rules)).isNull())


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document its measures, whether a base rule fails and whether the cascade keeps it."""
    text = F.col("text")
    order = measured_order(docs.select("text"), text_rules(text))
    d = docs.select("doc_id", "text", word_array(text).alias("w"))
    d = d.select(
        "doc_id", "text", "w", F.size("w").cast("bigint").alias("n_words"),
        F.length(F.array_join("w", "")).cast("bigint").alias("word_chars"),
        symbol_count(text).alias("n_symbols"), duplicate_lines(text).alias("n_dup_lines"),
        repeated_words(F.col("w")).alias("n_repeat_words"))
    base = base_rules(F.col("n_words"), F.col("n_repeat_words"))
    rules = base + style_rules(text, F.col("w"), F.col("n_symbols"), F.col("n_dup_lines"))
    return d.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    (base[0].rejects | base[1].rejects).alias("base_failed"),
                    first_rejection(rules, order).isNull().alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_report(documents(spark, data_dir, "doc_id", "text"))
