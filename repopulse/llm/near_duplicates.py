"""Near-duplicate documents by SimHash and a byte-position index.

A fingerprint is the 64-bit majority of the hashes of a text's three-word
shingles.  Two fingerprints are linked if they differ in at most ``MOST_BITS`` bits.

Two differing bits touch at most two of the eight bytes, so linked fingerprints
have at least six bytes in common, each at its own position.  The inverted index
therefore lists every fingerprint under each choice of six positions and the bytes
there: whatever meets in a list has reached the minimum count of shared positional
bytes.  A list holds fingerprints that differ in two bytes only, so it can't
grow beyond 65,536 of them, however large the corpus.  Pairs that meet are
verified bit by bit.

Equal fingerprints are one entry of the index, so copies are never paired.
Tables grow with the corpus, so joins merge sorted rows and never broadcast one.

Odd input: a null or wordless text has the fingerprint zero and is linked like
any other; a text of one or two words is one shingle; rows that repeat a
document id are separate documents; a null id never becomes a group's id unless
the group has no other.  Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.components import connected_components
from repopulse.session import work_dir

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 2
BYTES = 8


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest document id that links lead to.
    """
    marked, groups = _grouped(docs, id_col, text_col)
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = groups.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return marked.join(ids.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id."""
    marked, groups = _grouped(docs, id_col, text_col)
    row_key = F.struct("known_id", "digest")
    chosen = (
        marked.groupBy("fingerprint").agg(F.min(row_key).alias("row"))
        .join(groups.hint("merge"), "fingerprint")
        .groupBy("component").agg(F.min("row").alias("row"))
        .select("row.*")
    )
    keyed = docs.select(
        F.struct("*").alias("doc"), _known(F.col(id_col)).alias("known_id"), _digest(F.col(text_col)).alias("digest")
    )
    kept = keyed.join(chosen.hint("merge"), ["known_id", "digest"], "left_semi").dropDuplicates(["known_id", "digest"])
    return kept.select("doc.*")


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Every document's fingerprint, and every fingerprint's component."""
    spark = docs.sparkSession
    path = work_dir(spark, "fingerprints")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.select("doc_id", _digest(F.col("text")).alias("digest"), "text")
    rows.mapInArrow(_fingerprints, "doc_id bigint, digest string, fingerprint bigint").write.parquet(path)
    marked = spark.read.parquet(path).withColumn("known_id", _known(F.col("doc_id")))

    entries = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(_links(entries.select("fingerprint")))
    groups = entries.join(linked.hint("merge"), entries["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("component")
    )
    return marked, groups


def _links(entries: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints that differ in few bits."""
    shared = BYTES - MOST_BITS  # positional bytes that a linked pair has in common
    masks = [
        reduce(lambda mask, position: mask | 0xFF << 8 * position, chosen, 0)
        for chosen in combinations(range(BYTES), shared)
    ]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    index = entries.select(
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in signed]))
        .alias("positions", "bytes"),
        "fingerprint",
    )
    pairs = index.select("positions", "bytes", F.col("fingerprint").alias("a")).join(
        index.select("positions", "bytes", F.col("fingerprint").alias("b")).hint("merge"), ["positions", "bytes"]
    )
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return pairs.where((F.col("a") < F.col("b")) & (differing <= MOST_BITS)).select("a", "b")


def _digest(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def _known(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(2**63 - 1))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.array([simhash(text.as_py() or "") for text in batch.column(2)], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(marks.view(np.int64))],
            names=["doc_id", "digest", "fingerprint"],
        )


def simhash(text: str) -> int:
    """Each bit is set if more than half of the shingles' hashes have it."""
    from xxhash import xxh64_intdigest

    # Of bytes, these split at ASCII white space and change only A-Z.
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS))))
    if len(words) < SHINGLE_WORDS:
        shingles = [b" ".join(words)]
    hashes = np.array(list(map(xxh64_intdigest, shingles, repeat(HASH_SEED))), ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")
