"""Quality rules for documents, run as a short-circuit cascade.

Each rule is a condition on the text that rejects a document.  A document is kept
if no rule rejects it, so the order of the rules never changes the verdict, only
the work: ``order_rules`` times every rule on a sample, counts what it rejects, and
puts the rules with the most rejections per second first.  ``first_failure`` then
tries them in that order, and a document that fails one is not given to the next.

All rules are column expressions and run inside Spark's own operators.

Odd input: a null text has no words and fails ``few_words``; an empty table
leaves the rules in the order given.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows on which costs and selectivities are estimated.
SAMPLE_ROWS = 2_000

# White space other than the space itself.
BREAK = r"[\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """What stands between white space (space, tab, line and page breaks)."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), BREAK, " ")
    return F.array_remove(F.split(spaced, " "), "")


def word_chars(words: Column) -> Column:
    return F.char_length(F.array_join(words, "")).cast("long")


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(pattern)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Each window becomes its 64-bit hash and its position.  After sorting, equal windows
    are neighbours.
    """

    def count(w: Column) -> Column:
        n = F.greatest(F.size(w) - 2, F.lit(0))
        return bound(windows(w, n), covered)

    def windows(w: Column, n: Column) -> Column:
        return F.sort_array(
            F.transform(
                F.slice(w, F.lit(1), n),
                lambda word, i: F.struct(
                    F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at")
                ),
            )
        )

    def covered(windows: Column) -> Column:
        before = lambda k: F.get(windows, k - 1)
        equal_pairs = F.array_compact(
            F.transform(
                windows, lambda x, k: F.when(x["hash"] == before(k)["hash"], F.array(x["at"], before(k)["at"]))
            )
        )
        starts = F.sort_array(F.array_distinct(F.flatten(equal_pairs)))
        return bound(starts, lambda starts: F.aggregate(
            F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, part: total + part,
        ))

    return bound(words, count)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Column], Column]


FEW_WORDS = Rule("few_words", lambda text: F.size(words(text)) < 50)
REPEATED_WORDS = Rule(
    "repeated_words",
    lambda text: bound(words(text), lambda w: 100 * repeated_words(w) > 50 * F.size(w)),
)
SYMBOLS = Rule("symbols", lambda text: 50 * count_matches(text, SYMBOL) > F.char_length(text))
DUPLICATE_LINES = Rule(
    "duplicate_lines", lambda text: 2 * duplicate_lines(text) > count_matches(text, "\n") + 1
)
UPPER_CASE = Rule("upper_case", lambda text: 2 * count_matches(text, r"\p{Lu}") > F.char_length(text))
PLACEHOLDER = Rule("placeholder", lambda text: text.rlike("(?i)lorem ipsum"))

BASE_RULES = (FEW_WORDS, REPEATED_WORDS)
STYLE_RULES = (SYMBOLS, DUPLICATE_LINES, UPPER_CASE, PLACEHOLDER)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], text_col: str = "text") -> list[Rule]:
    """The rules by rejections per second on a sample, the best first."""
    # Reads only as many partitions as it takes to fill the sample.
    texts = docs.select(F.col(text_col).alias("text"))
    sample = docs.sparkSession.createDataFrame(texts.take(SAMPLE_ROWS), "text string").persist()
    sample.count()

    def rejections_per_second(rule: Rule) -> float:
        found = sample.agg(F.count_if(rule.rejects(F.col("text"))))
        found.collect()  # compiles the expression
        began = time.perf_counter()
        rejected = found.collect()[0][0]
        return rejected / (time.perf_counter() - began)

    worth = {rule.name: rejections_per_second(rule) for rule in rules}
    sample.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule.name])


def first_failure(rules: list[Rule], text: Column) -> Column:
    """The first rule that rejects the text, null if none does."""
    failure = F.lit(None).cast("string")
    for rule in reversed(rules):
        failure = F.when(rule.rejects(text), rule.name).otherwise(failure)
    return failure


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that every rule accepts, with all their columns."""
    rules = order_rules(docs, BASE_RULES + STYLE_RULES, text_col)
    return docs.where(first_failure(rules, F.col(text_col)).isNull())


def quality_signals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's counts and the verdict of all rules.

    The counts decide the base rules; only documents that pass those go through
    the cascade of the others.
    """
    rules = order_rules(docs, STYLE_RULES, text_col)
    text = F.col("text")
    counted = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .withColumn("words", words(text))
        .select(
            "doc_id", "text",
            F.size("words").cast("long").alias("n_words"),
            word_chars(F.col("words")).alias("word_chars"),
            count_matches(text, SYMBOL).alias("n_symbols"),
            duplicate_lines(text).alias("n_dup_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        )
    )
    passes = F.when(F.col("base_failed"), False).otherwise(first_failure(rules, text).isNull())
    return counted.withColumn("kept", passes).drop("text")
