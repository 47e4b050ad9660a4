"""How much the vocabulary of each source differs from the others in its language.

Terms are runs of letters, only A-Z lower-cased.  Python workers count the terms of a
few megabytes of text at a time on packed words (``packed_terms``); Spark adds the
counts up.  A language keeps the terms found in enough of its documents.  With V kept
terms, N their occurrences in a source and count those of one term, the term's share
is ``1 + floor(10^9 * (count + 2) / (N + 2 * V))``, and shares p and q are
``floor((p - q)^2 / (p + q))`` apart.

Two kinds of row result, ranked for every language and source:

- ``pair``: another source of the language, and the sum over all kept terms;
- ``term``: a term that the source uses more than its language does, the top ones only.

Odd input: null text, language or source count as empty strings; a source without terms
still has its pairs; in a language that keeps no term all pairs are 0 apart; repeated
rows are documents of their own; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.llm.packed_terms import find_terms, slices, term_bytes
from repopulse.session import work_dir

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 10**9

LETTERS = term_bytes(digits=False)


def source_divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``."""
    spark = docs.sparkSession
    rows = docs.select(
        *[
            F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)
            for column, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))
        ]
    )
    path = work_dir(spark, "vocabulary")
    _vocabulary(rows).write.parquet(f"{path}/terms")
    vocabulary = spark.read.parquet(f"{path}/terms")
    # Read back from a file, its size is known and Spark can broadcast it to a language's many terms.
    _sources(rows, vocabulary).write.parquet(f"{path}/sources")
    sources = spark.read.parquet(f"{path}/sources")
    shares = _shares(vocabulary, sources)
    return _pairs(shares, sources).unionByName(_characteristic_terms(shares))


def _vocabulary(rows: DataFrame) -> DataFrame:
    """One row for each kept term of a language, with its count in each source."""
    counted = rows.mapInArrow(_count_terms, "lang string, source string, term string, count bigint, docs bigint")
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("counts"),  # one entry for each source
        F.sum("count").alias("count"),
        F.sum("docs").alias("docs"),
    )
    return by_term.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs")


def _sources(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One row for each language: its sources in order, and how many kept terms each holds."""
    held = vocabulary.select("lang", F.explode("counts").alias("source", "count"))
    totals = held.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    every = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    entries = F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total"))))
    kept = vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("count").alias("lang_total"))
    return every.groupBy("lang").agg(entries.alias("sources")).join(kept, "lang", "left")


def _shares(vocabulary: DataFrame, sources: DataFrame) -> DataFrame:
    """Every kept term's share in its language and in each source, absent terms included."""

    def in_source(source: Column) -> Column:
        count = F.coalesce(F.col("counts")[source["source"]], F.lit(0))
        return F.struct(
            source["source"].alias("source"), count.alias("count"), _share(count, source["total"]).alias("share")
        )

    return vocabulary.join(sources, "lang").select(
        "lang", "term", _share(F.col("count"), F.col("lang_total")).alias("lang_share"),
        F.transform("sources", in_source).alias("shares"),
    )


def _share(count: Column, total: Column) -> Column:
    # Decimals, because the product outgrows 64 bits for counts of ten thousand million.
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (count + 2).cast("decimal(19,0)")
    return F.call_function("div", scaled, (total + 2 * F.col("n_terms")).cast("decimal(19,0)")) + 1


def _characteristic_terms(shares: DataFrame) -> DataFrame:
    used_more = F.filter("shares", lambda s: (s["count"] > 0) & (s["share"] > F.col("lang_share")))
    found = shares.select("lang", "term", "lang_share", F.explode(used_more).alias("s"))
    apart = F.col("s.share") - F.col("lang_share")
    value = F.call_function("div", apart * apart, F.col("s.share") + F.col("lang_share"))
    rows = found.select(
        "lang", F.col("s.source").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
        value.alias("value"),
    )
    return _ranked(rows).where(F.col("rank") <= TOP_TERMS)


def _pairs(shares: DataFrame, sources: DataFrame) -> DataFrame:
    sums = (
        shares.select("lang", F.transform("shares", lambda s: s["share"]).alias("shares"))
        .mapInArrow(_compare_sources, "lang string, at int, other int, value bigint")
        .groupBy("lang", "at", "other").agg(F.sum("value").alias("value"))
    )
    each = sources.select("lang", F.posexplode("sources.source").alias("at", "source"), F.col("sources.source").alias("all"))
    pairs = each.select("lang", "at", "source", F.posexplode("all").alias("other", "item")).where("at != other")
    rows = pairs.join(sums, ["lang", "at", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )
    return _ranked(rows)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs in each source of a slice, and in how many documents."""
    for batch in batches:
        for part in slices(batch, "text"):
            lang, source = (part.column(name).dictionary_encode() for name in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            order = np.argsort(group, kind="stable")
            terms = find_terms(part.column("text").take(pa.array(order)), LETTERS)
            by_term, fresh = terms.by_term()
            if not len(by_term):
                continue
            doc = terms.rows[by_term]
            in_group = group[order][doc]
            fresh[1:] |= in_group[1:] != in_group[:-1]
            new_doc = fresh.copy()
            new_doc[1:] |= doc[1:] != doc[:-1]
            runs = np.flatnonzero(fresh)
            lang_at, source_at = np.divmod(in_group[runs], len(source.dictionary))
            yield pa.RecordBatch.from_arrays(
                [
                    lang.dictionary.take(pa.array(lang_at)), source.dictionary.take(pa.array(source_at)),
                    terms.text(by_term[runs]), pa.array(np.diff(np.r_[runs, len(by_term)])),
                    pa.array(np.add.reduceat(new_doc, runs, dtype=np.int64)),
                ],
                names=["lang", "source", "term", "count", "docs"],
            )


def _compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every two sources of a language, how far apart the terms of a batch are in sum."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            mine = batch.column("shares").filter(pa.array(langs.indices.to_numpy() == code))
            shares = mine.flatten().to_numpy().reshape(len(mine), -1)
            n = shares.shape[1]
            for at in range(n):
                apart = shares - shares[:, at : at + 1]
                sums = (apart * apart // (shares + shares[:, at : at + 1])).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n), pa.array([at] * n, pa.int32()), pa.array(np.arange(n, dtype=np.int32)), pa.array(sums)],
                    names=["lang", "at", "other", "value"],
                )
