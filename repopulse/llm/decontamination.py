"""Find benchmark passages in documents by winnowed fingerprints.

Words are runs of digits, letters and non-ASCII characters, compared without the
case of A-Z.  A benchmark item is present where a document holds ``WINDOW``
consecutive words of it, or the whole item if that is shorter.

The fingerprint of a window is the smallest hash of its ``GRAM``-word grams.
Equal windows have equal fingerprints, so joining the fingerprints of documents
and items misses no shared window, and only about one gram in four has to be
joined.  Around the hits, whole windows are then compared word for word and
overlapping ones extended to spans.

Everything is keyed by a digest of the text: equal documents are examined once,
and the result doesn't depend on their ids.

Odd input: a null or wordless text has no words and no hits; a null or wordless
item has no window; rows that repeat a document id get a row each; items that share an
id count as one item with several texts, and items without an id share the empty one;
an empty benchmark leaves every document clean.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.quality_rules import count_matches

WINDOW = 10
GRAM = 5

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def find_passages(
    docs: DataFrame, benchmark: DataFrame,
    id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn(
        "digest", F.md5("text")
    )
    found = _passages(
        texts.select("digest", "text"),
        benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text")),
    )
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        texts.select("doc_id", "digest", count_matches(F.col("text"), WORD).alias("n_words"))
        .join(found, "digest", "left")
        .select(
            "doc_id", "n_words", n_hit.alias("n_hit"),
            F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
        )
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns."""
    texts = docs.select(F.md5(text_col).alias("digest"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    found = _passages(texts, items).select("digest")
    return docs.join(found, F.md5(docs[text_col]) == found["digest"], "left_anti")


def _passages(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``digest``, ``n_hit`` and the sorted ``items`` of texts with a passage."""
    items = benchmark.select(
        F.coalesce("item_id", F.lit("")).alias("item_id"), _words(F.col("text")).alias("words")
    ).where(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    # At most WINDOW different lengths, and usually one.
    lengths = sorted(row[0] for row in items.select("length").distinct().collect())
    if not lengths:
        return texts.select("digest", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items")).limit(0)

    item_windows = _each_length(
        lengths, lambda n: F.when(F.col("length") == n, _windows(F.col("words"), n))
    )
    # One row for each passage, however many items share it.
    passages = (
        items.select("item_id", "words", F.explode(item_windows).alias("w"))
        .groupBy(_passage("words", "w.start", "w.end").alias("passage"), "w.fingerprint")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    fingerprints = passages.select("fingerprint").distinct()

    hits = (
        texts.withColumn("words", _words(F.col("text")))
        .select("digest", F.explode(F.array_distinct(
            _each_length(lengths, lambda n: _fingerprints(F.col("words"), n))
        )).alias("fingerprint"))
        .join(fingerprints, "fingerprint")
        .groupBy("digest").agg(F.collect_set("fingerprint").alias("hits"))
    )
    around_hits = _each_length(
        lengths, lambda n: F.filter(_windows(F.col("words"), n), lambda w: F.array_contains("hits", w["fingerprint"]))
    )
    spans = (
        texts.join(hits, "digest").dropDuplicates(["digest"])
        .withColumn("words", _words(F.col("text")))
        .select("digest", "words", F.explode(around_hits).alias("w"))
        .select("digest", "w.start", "w.end", _passage("words", "w.start", "w.end").alias("passage"))
        .join(passages.drop("fingerprint"), "passage")
    )
    return spans.groupBy("digest").agg(
        _covered(F.array_sort(F.collect_set(F.struct("start", "end")))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items"),
    )


def _words(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.array_remove(F.split(F.regexp_replace(lower, SEPARATORS, " "), " "), "")


def _each_length(lengths: list[int], windows) -> Column:
    return F.concat(*[F.coalesce(windows(n), F.array()) for n in lengths]) if len(lengths) > 1 else windows(lengths[0])


def _fingerprints(words: Column, length: int) -> Column:
    """The fingerprint of the window of ``length`` words that starts at each word."""
    gram = min(GRAM, length)
    starts = lambda n: F.slice(words, F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(0)))
    grams = F.transform(
        starts(gram), lambda word, i: F.xxhash64(word, *[F.get(words, i + j) for j in range(1, gram)])
    )
    if gram == length:
        return grams
    smallest = lambda grams: F.transform(
        F.slice(grams, F.lit(1), F.greatest(F.size(grams) - (length - gram), F.lit(0))),
        lambda hash, i: F.least(hash, *[F.get(grams, i + j) for j in range(1, length - gram + 1)]),
    )
    return F.get(F.transform(F.array(grams), smallest), F.lit(0))


def _windows(words: Column, length: int) -> Column:
    return F.transform(
        _fingerprints(words, length),
        lambda fingerprint, i: F.struct(
            fingerprint.alias("fingerprint"), i.alias("start"), (i + length).alias("end")
        ),
    )


def _passage(words: str, start: str, end: str) -> Column:
    return F.array_join(F.slice(F.col(words), F.col(start) + 1, F.col(end) - F.col(start)), " ")


def _covered(spans: Column) -> Column:
    """How many words lie in at least one of the sorted spans."""
    step = lambda done, span: F.struct(
        F.greatest(done["end"], span["end"]).alias("end"),
        (done["n"] + F.greatest(span["end"] - F.greatest(done["end"], span["start"]), F.lit(0))).alias("n"),
    )
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, nothing, step, lambda done: done["n"])
