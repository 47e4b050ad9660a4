"""Ranked search for words over all documents, by K2-treaps.

``build_index`` deals the documents into blocks of a few megabytes.  A block is a grid of
its terms and documents.  A place holds the term's impact in the document,
``10^9 * tf div (1000 * tf + 20 * m)``, with ``m = 50 + (50 * n * N) div L`` for a document
of ``n`` terms among ``N`` documents with ``L`` terms in all.  The grid is kept as a
K2-treap (``k2_treap``), whose cells know their greatest impact.

``search`` gives the best documents for each query.  A term found in ``df`` documents weighs
``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, and a document scores the weighted sum of
its impacts.  In every block, the paths of a query's terms go down the treap together, most
promising range of documents first.  A task keeps the best of all its blocks, so that each block must
only beat what earlier ones gave, and Spark merges the lists of the tasks.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, only A-Z lower-cased.

Odd input: null and termless texts are never found and don't count in ``N``; a query
without terms, or whose terms occur nowhere, gives no rows; repeated documents are ranked one by
one, those without an id after others of equal score; exactly repeated queries are one
query, while an id with several texts has a list for each of them; other columns play no part.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.llm import k2_treap
from repopulse.llm.packed_terms import SLICE_BYTES, find_terms, slices, term_bytes

BEST = 50
QUERY_BYTES = 4 << 20  # text of the queries that are searched for in one job

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TERM_BYTES = term_bytes(digits=True)
ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

BLOCKS = (
    "doc_ids array<bigint>, terms binary, documents binary, depth int, quarters binary, tops binary, singles binary"
)


def build_index(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = SLICE_BYTES
) -> None:
    """Write the index of ``docs``: ``blocks`` of so much text each, and ``totals`` with N and L."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts = rows.select("text").mapInArrow(_count_terms, "documents bigint, terms bigint")
    totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("documents", "terms")])
    totals.write.parquet(f"{path}/totals")
    known = docs.sparkSession.read.parquet(f"{path}/totals").first()
    to_blocks = partial(_index_blocks, known["documents"], known["terms"], block_bytes)
    rows.mapInArrow(to_blocks, BLOCKS).write.parquet(f"{path}/blocks")


def search(
    spark: SparkSession, path: str, queries: DataFrame, n: int = BEST, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``n`` best documents for each query."""
    items = queries.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")).distinct()
    found = None
    for some in _bounded(items.toLocalIterator(prefetchPartitions=True)):
        best = _search_some(spark, path, some, items.schema["item_id"].dataType, n)
        found = best if found is None else found.unionByName(best)
    return found


def _bounded(items: Iterator) -> Iterator[list[tuple]]:
    """Queries in lists of bounded size, one empty list if there are none."""
    some, size, any_yet = [], 0, False
    for item in items:
        terms = sorted(set(TERM.findall((item["text"] or "").translate(ASCII_LOWER))))
        some.append((item["item_id"], terms))
        size += sum(map(len, terms)) + 100
        if size >= QUERY_BYTES:
            yield some
            some, size, any_yet = [], 0, True
    if some or not any_yet:
        yield some


def _search_some(spark: SparkSession, path: str, items: list[tuple], id_type, n: int) -> DataFrame:
    blocks, total = spark.read.parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/totals").first()["documents"]
    terms = sorted({term for _, wanted in items for term in wanted})
    at = {term: i for i, term in enumerate(terms)}
    in_documents = np.zeros(len(terms), np.int64)
    for row in (
        blocks.select("terms", "documents").mapInArrow(partial(_document_counts, terms), "term int, documents bigint")
        .groupBy("term").agg(F.sum("documents").alias("documents")).collect()  # at most one row for each term asked for
    ):
        in_documents[row["term"]] = row["documents"]
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in in_documents.tolist()], np.int64)
    wanted = [np.array([at[term] for term in own], np.int64) for _, own in items]
    scored = blocks.mapInArrow(partial(_best_of_blocks, terms, weights, wanted, n), "query int, doc_id bigint, score bigint")

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    schema = f"query int, item_id {id_type.simpleString()}"
    ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], schema)
    return best.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    documents = terms = 0
    for batch in batches:
        for part in slices(batch, "text"):
            rows = find_terms(part.column("text"), TERM_BYTES).rows
            terms += len(rows)
            documents += np.count_nonzero(np.bincount(rows))
    yield pa.RecordBatch.from_arrays([pa.array([documents]), pa.array([terms])], names=["documents", "terms"])


def _index_blocks(
    n_docs: int, n_terms: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", block_bytes):
            terms = find_terms(part.column("text"), TERM_BYTES)
            by_term, fresh = terms.by_term()
            if not len(by_term):
                continue
            doc, first_of_term = terms.rows[by_term], by_term[fresh]
            term = np.cumsum(fresh) - 1
            fresh[1:] |= doc[1:] != doc[:-1]
            places = np.flatnonzero(fresh)
            tf = np.diff(np.r_[places, len(doc)])
            term, doc = term[places], doc[places]
            # Python's integers, because n * N outgrows 64 bits first.
            lengths, at = np.unique(np.bincount(terms.rows, minlength=part.num_rows), return_inverse=True)
            m = np.array([50 + 50 * n * n_docs // n_terms for n in lengths.tolist()], np.int64)[at]
            # Frequent terms come first and rare ones follow their documents, so filled cells lie close together.
            documents = np.bincount(term)
            order = np.lexsort((doc[np.cumsum(documents) - documents], -documents))
            row_of = np.empty_like(order)
            row_of[order] = np.arange(len(order))
            impact = 10**9 * tf // (1000 * tf + 20 * m[doc])
            treap = k2_treap.encode(row_of[term], doc, impact)
            names = pc.binary_join(pa.ListArray.from_arrays([0, len(order)], terms.text(first_of_term[order])), "\0")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())), names.cast(pa.binary()),
                    pa.array([documents[order].astype("<i4").tobytes()]), pa.array([treap[0]], pa.int32()),
                    *[pa.array([data]) for data in treap[1:]],
                ],
                names=["doc_ids", "terms", "documents", "depth", "quarters", "tops", "singles"],
            )


def _rows_of(terms: pa.Array, block_terms: bytes) -> np.ndarray:
    """The row of each term in a block, or -1."""
    data = np.frombuffer(block_terms, np.uint8)
    ends = np.r_[np.flatnonzero(data == 0), len(data)]
    # Each term but the first has the separator before it.
    offsets = np.r_[0, ends].astype(np.int32)
    own = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(block_terms)])
    found = np.asarray(pc.index_in(pc.binary_join_element_wise(b"\0", terms, b""), own).fill_null(-1)).copy()
    first = pc.index(terms, own[0]).as_py()
    if first >= 0:
        found[first] = 0
    return found


def _document_counts(terms: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, wanted = np.zeros(len(terms), np.int64), pa.array(terms, pa.string()).cast(pa.binary())
    for batch in batches:
        for names, documents in zip(batch.column("terms"), batch.column("documents")):
            rows = _rows_of(wanted, names.as_py())
            counts[rows >= 0] += np.frombuffer(documents.as_py(), "<i4")[rows[rows >= 0]]
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(counts[held])], names=["term", "documents"])


def _best_of_blocks(
    terms: list[str], weights: np.ndarray, wanted: list[np.ndarray], n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The best documents for each query among all blocks of a task."""
    names = pa.array(terms, pa.string()).cast(pa.binary())
    nobody = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
    best = [nobody] * len(wanted)
    for batch in batches:
        for block in batch.to_pylist():
            treap = k2_treap.K2Treap(block["depth"], block["quarters"], block["tops"], block["singles"])
            rows = _rows_of(names, block["terms"])
            unknown = np.array([i is None for i in block["doc_ids"]])
            doc_ids = np.array([i or 0 for i in block["doc_ids"]], np.int64)
            for query, own in enumerate(wanted):
                held = own[(rows[own] >= 0) & (weights[own] > 0)]
                if len(held):
                    scores, ids, lost = best[query]
                    floor = int(scores[-1]) if len(scores) == n else 0
                    docs, sums = treap.best_columns(rows[held].astype(np.int64), weights[held], n, floor)
                    scores, ids, lost = np.r_[scores, sums], np.r_[ids, doc_ids[docs]], np.r_[lost, unknown[docs]]
                    first = np.lexsort((ids, lost, -scores))[:n]
                    best[query] = scores[first], ids[first], lost[first]
    for query, (scores, ids, lost) in enumerate(best):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(ids), query, np.int32)), pa.array(ids, mask=lost), pa.array(scores)],
            names=["query", "doc_id", "score"],
        )
