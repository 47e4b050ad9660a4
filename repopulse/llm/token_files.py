"""Token files: the ids of a tokenized corpus, packed for training.

A token file is a Parquet dataset of segments in ascending id order.  A segment
holds whole documents, about ``SEGMENT_IDS`` token ids together:

=============  ===============================================================
part, segment  position of the segment; (part, segment) sorts the corpus
start          ids in earlier segments of the same part
doc_ids        the documents, in order
lengths        ids of each document, its end id included
codebook       the segment's distinct ids, the most frequent first (uint32)
words          Simple-8b words that code positions in the codebook (uint64)
offsets        first word of every block of 1,024 ids (uint32)
=============  ===============================================================

Frequent ids get small codes, so more of them fit into a word.  Parquet carries
the bytes because Spark then commits the files atomically, repeats lost tasks
and reads from any store.

Odd input: a null text is an empty one and gives the end id alone; rows with a
repeated or null document id stay separate documents, nulls first; an empty table
gives an empty file.  Other columns of the input aren't read.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.llm.simple8b import pack, unpack

SEGMENT_IDS = 1 << 20
SEGMENTS = (
    "part int, segment int, start bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "codebook binary, words binary, offsets binary"
)


def write_token_file(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Tokenize ``docs`` and write the ids to ``path`` in ascending id order."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        part, segment, start = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        coded: list[bytes] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                coded.append(encoder.encode(text.as_py() or "") + end)
                doc_ids.append(doc_id)
                size += len(coded[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield _segment(part, segment, start, doc_ids, coded)
                    segment, start = segment + 1, start + size
                    doc_ids, coded, size = [], [], 0
        if doc_ids:
            yield _segment(part, segment, start, doc_ids, coded)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(segments, SEGMENTS).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id``, ``start``, ``ids``.

    ``start`` counts the ids of all documents before it.
    """
    return _documents(spark, path, "ids array<bigint>", lambda ids: ids.tolist())


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document.

    The ids are decoded from the file; the checksum covers them as little-endian
    unsigned 32-bit integers.
    """
    return _documents(spark, path, "ids_crc32 bigint", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _documents(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    name, kind = column.split(" ")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                codes = unpack(
                    np.frombuffer(row["words"], "<u8"), np.frombuffer(row["offsets"], "<u4"),
                    np.zeros(0, np.uint64), int(ends[-1]),
                )
                ids = np.frombuffer(row["codebook"], "<u4")[codes]
                starts = ends - lengths
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([row["part"]] * len(ends), pa.int32()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array(starts + row["start"]),
                        "n_tokens": pa.array(lengths),
                        name: pa.array(
                            [value(ids[a:b]) for a, b in zip(starts, ends)],
                            pa.list_(pa.int64()) if kind.startswith("array") else pa.int64(),
                        ),
                    }
                )

    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row per part, which is one per task of the writing job.
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        segments.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
        .groupBy("part").agg(F.sum("n").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("before"))
    )
    documents_of = segments.mapInArrow(
        documents, f"part int, doc_id bigint, start bigint, n_tokens bigint, {column}"
    )
    return documents_of.join(parts, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", name
    )


def _segment(part: int, segment: int, start: int, doc_ids: list[int], coded: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(coded), "<u4")
    counts = np.bincount(ids)
    codebook = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    codes = np.zeros(len(counts), np.uint64)
    codes[codebook] = np.arange(len(codebook), dtype=np.uint64)
    words, offsets, _ = pack(codes[ids])
    return pa.RecordBatch.from_pydict(
        {
            "part": pa.array([part], pa.int32()),
            "segment": pa.array([segment], pa.int32()),
            "start": pa.array([start], pa.int64()),
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": pa.array([[len(c) // 4 for c in coded]], pa.list_(pa.int64())),
            "codebook": pa.array([codebook.astype("<u4").tobytes()], pa.binary()),
            "words": pa.array([words.astype("<u8").tobytes()], pa.binary()),
            "offsets": pa.array([offsets.astype("<u4").tobytes()], pa.binary()),
        }
    )


class _Encoder:
    """A tokenizer that remembers the ids of the words it has met.

    The tokenizer never joins characters across a space that follows a visible
    character, so words can be encoded apart.  Texts with white space on both
    sides of a space are encoded whole, and so are texts that spell a special token.
    """

    MOST_WORDS = 1_200_000

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.after_space: dict[str, bytes] = {}
        self.joined = re.compile(r"\s (?:\s|$)")
        # Tokens that begin with a space; the vocabulary writes it as this letter.
        space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ")[0][0]
        self.begins_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.begins_word[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(space)]] = True

    def encode(self, text: str) -> bytes:
        if self.joined.search(text) or any(token in text for token in self.special):
            return self._ids(text)
        first, *words = text.split(" ")
        found = list(map(self.after_space.get, words))
        if None in found:
            self._learn([word for word, ids in zip(words, found) if ids is None])
            found = map(self.after_space.__getitem__, words)
        coded = self._ids(first) + b"".join(found)
        if len(self.after_space) > self.MOST_WORDS:
            self.after_space.clear()
        return coded

    def _learn(self, words: list[str]) -> None:
        """Encode new words, all in one call, and tell them apart by their spaces."""
        plain = [word for word in dict.fromkeys(words) if word and word.strip() == word]
        ids = np.frombuffer(self._ids("".join(" " + word for word in plain)), "<u4")
        starts = np.flatnonzero(self.begins_word[ids])
        if len(starts) == len(plain):
            data, bounds = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
            self.after_space.update(zip(plain, map(data.__getitem__, map(slice, bounds, bounds[1:]))))
        for word in words:
            if word not in self.after_space:
                self.after_space[word] = self._ids(" " + word)

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


_ENCODERS: dict[str, _Encoder] = {}


def _encoder(tokenizer_file: str) -> _Encoder:
    """The worker process's encoder, kept from task to task."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = _Encoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]
