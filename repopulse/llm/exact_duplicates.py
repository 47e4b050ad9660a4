"""Exact duplicates, with frequent texts apart from the rest.

Texts are equal if nothing but ASCII white space tells them apart.  They are compared by
the SHA-256 digest of what is left without it.  Of equal texts, the longest original stays,
of equally long ones that with the smallest id.

A text copied a thousand million times would send all its copies to one task.  A
Misra-Gries summary therefore names every digest that more than one row in a thousand
has, at most a thousand of them, some by mistake.  Counting these exactly, combined
before the shuffle, drops the mistaken ones and finds the row of each that stays.  These few
winners are broadcast, and the copies are settled where they are.  Only the other digests are
shuffled, in groups of a thousandth of the rows at most.

Odd input: a null text counts as empty, and texts of white space alone equal it; rows without
an id lose to rows with one; of repeated rows, exactly one stays; other columns play no part
and pass through ``drop_duplicates``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import work_dir

FREQUENT_SHARE = 0.001
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document: ``doc_id``, ``keep_id`` (the one of its group that stays),
    ``group_size``, ``kept`` and ``text_sha256``."""
    spark = docs.sparkSession
    path = work_dir(spark, "text-digests")
    docs.select(
        F.col(id_col).alias("doc_id"),
        _digest(F.col(text_col)).alias("text_sha256"),
        F.coalesce(F.char_length(text_col), F.lit(0)).alias("n_chars"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(path)
    rows = spark.read.parquet(path).withColumn(
        "place", F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "row")
    )
    winners = _frequent_winners(rows)
    settled = rows.join(F.broadcast(winners), "text_sha256")  # at most 1 / FREQUENT_SHARE winners
    others = rows.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
    group = Window.partitionBy("text_sha256")
    others = others.withColumns({"best": F.min("place").over(group), "group_size": F.count("*").over(group)})
    return settled.unionByName(others).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256",
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept")
    # Ids are compared null-safe, and rows that repeat an id and a text are reduced to one.
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_digest"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("own_id"), _digest(F.col(text_col)).alias("digest"))
    same = rows["own_id"].eqNullSafe(kept["kept_id"]) & (rows["digest"] == kept["kept_digest"])
    order = Window.partitionBy("digest", "own_id").orderBy(F.desc_nulls_last(F.char_length(F.col(f"doc.`{text_col}`"))))
    staying = rows.join(kept, same, "left_semi").withColumn("place", F.row_number().over(order))
    return staying.where("place = 1").select("doc.*")


def _frequent_winners(rows: DataFrame) -> DataFrame:
    """For every truly frequent digest, its group's size and the row that stays."""
    candidates = rows.freqItems(["text_sha256"], FREQUENT_SHARE).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    counted = (
        rows.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256").agg(F.min("place").alias("best"), F.count("*").alias("group_size"))
    )
    least = rows.agg((F.count("*") * FREQUENT_SHARE).alias("least"))
    return counted.join(F.broadcast(least), F.col("group_size") > F.col("least")).drop("least").checkpoint()


def _digest(text: Column) -> Column:
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)
