"""Remove byte passages that an earlier document already holds.

A byte goes if a string of ``LENGTH`` bytes around it also starts in a document
with a smaller id.  Matching is exact, on UTF-8 bytes, and never crosses documents.

Comparing all strings of a corpus would shuffle many times its size, so strings
are routed by a fingerprint: the smallest hash of the ``GRAM``-byte grams inside
them.  Equal strings have equal fingerprints, and neighbouring strings mostly share
theirs, which leaves about one fingerprint for fourteen bytes.

1. Tasks gather the fingerprints by value and report those that several texts hold.
2. Each text cuts out its stretches with a shared fingerprint.
3. Tasks gather stretches by fingerprint, compare all strings in them and
   report those that an earlier document holds, as spans.
4. The spans are cut from the texts.

A passage that very many texts hold would bring all of them to one task.  A sample
shows which fingerprints are that frequent.  Their strings are first compared within
each batch of texts, and only the earliest of each string goes on, routed by its own
hash.  The sample decides the route alone, never the result.

Texts and stretches are shuffled compressed.

Equal texts take part once, as the document with the smallest id; the others go
whole if they have ``LENGTH`` bytes.

Odd input: a null text is an empty one, and shorter texts than ``LENGTH`` stay as
they are; a null id counts as larger than all others; rows that repeat both id and
text are all kept or cut alike.  Texts are told apart by a 64-bit hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH = 50
GRAM = 24  # shorter ones are shared by ever more texts that have no string in common
# A fingerprint is frequent if more texts have it than this many tasks' share of all texts.
# Its stretches would then make up a good part of the task that compares them.
SHARES = 10
FREQUENT = 20  # texts of the sample that must have it
NO_ID = 2**63 - 1  # stands for a null id
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# What a task holds expanded at once; the hashes of all strings in it take several times as much.
TEXT_BYTES = 2**25
STRETCH_BYTES = 2**21

# Fingerprints and the texts they belong to, packed by the task that gets them.
DEALT = "part int, text_keys binary, prints binary"
# A stretch has its bytes, a single string only its hash as ``print``.  ``place`` is where they
# start; a known repeat also has its end there, above the lowest 32 bits.
STRETCHES = pa.schema([
    ("print", pa.int64()), ("text_key", pa.int64()), ("id_key", pa.int64()), ("place", pa.int64()), ("data", pa.binary()),
])
# The stretches of one batch of texts for one task.
PACKED = "part int, packed binary"
REPORT = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is cut from every document, and the digest of what stays."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = batch.column("doc").field(text_col)
            columns = (batch.column("doc_id"), texts, batch.column("starts"), batch.column("ends"))
            for doc_id, text, starts, ends in zip(*(column.to_pylist() for column in columns)):
                data = _expanded(text)
                kept, spans = cut(data, starts or [], ends or [])
                digest = hashlib.sha256(kept).hexdigest()
                rows.append((doc_id, len(data), len(data) - len(kept), spans, digest))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()])],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            ) if rows else pa.RecordBatch.from_pylist([], schema=pa.schema(
                [(name, pa.int64()) for name in ("doc_id", "n_bytes", "n_removed", "n_spans")]
                + [("kept_sha256", pa.string())]
            ))

    doc_id = F.when(F.col("id_key") < NO_ID, F.col("id_key"))
    return _with_spans(docs.select(id_col, text_col), id_col, text_col).select(
        doc_id.alias("doc_id"), "doc", "starts", "ends"
    ).mapInArrow(report, REPORT)


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut from the text, all columns kept.

    Characters that a cut divides are dropped.
    """

    @F.arrow_udf("string")
    def without(documents: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        left = []
        for text, *span in zip(documents.field(text_col).to_pylist(), starts.to_pylist(), ends.to_pylist()):
            data = None if text is None else _expanded(text)
            if data and span[0]:
                data = cut(data, *span)[0].decode("utf-8", "ignore").encode("utf-8")
            left.append(data)
        return pa.array(left, pa.binary()).cast(pa.string(), safe=False)

    text = without(F.col("doc"), F.col("starts"), F.col("ends"))
    return _with_spans(docs, id_col, text_col).select(
        *[text.alias(name) if name == text_col else F.col("doc")[name].alias(name) for name in docs.columns]
    )


def cut(data: bytes, starts: list[int], ends: list[int]) -> tuple[bytes, int]:
    """``data`` without the spans, and how many separate runs they cover."""
    kept, done, runs = [], 0, 0
    for start, end in sorted(zip(starts, ends)):
        if start > done or not runs:
            kept.append(data[done:start])
            runs += 1
        done = max(done, end)
    return b"".join([*kept, data[done:]]), runs


def _data(text: Column) -> Column:
    return F.encode(F.coalesce(text, F.lit("")), "UTF-8")


def _keys(id_col: str, text_col: str) -> list[Column]:
    return [
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id_key"),
    ]


def _compressed(data: bytes | pa.Buffer) -> bytes:
    """``data`` after its length, which decompression needs."""
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def _expanded(data: bytes | None) -> bytes:
    return pa.decompress(data[4:], int.from_bytes(data[:4], "little"), "zstd", asbytes=True) if data else b""


def _with_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` as structs ``doc`` with their text compressed, their keys, and the ``starts`` and
    ``ends`` of what is to be cut from the text, or nulls.

    Pass ``doc`` on whole: taking only fields of it makes Spark shuffle the documents twice.
    """

    @F.arrow_udf("binary")
    def compressed(texts: pa.Array) -> pa.Array:
        return pa.array([_compressed(text.as_buffer()) if text.is_valid else None for text in texts], pa.binary())

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [compressed(name).alias(name) if name == text_col else F.col(name) for name in docs.columns]
    # Both joins take whole documents, so that one shuffle of them serves both.
    spread = docs.select(*_keys(id_col, text_col), F.struct(*columns).alias("doc")).repartition(n, "text_key", "id_key")
    rows = docs.select(*_keys(id_col, text_col), _data(F.col(text_col)).alias("data"))
    texts = rows.where(F.octet_length("data") >= LENGTH)
    firsts = texts.groupBy("text_key").agg(F.min("id_key").alias("id_key"))
    frequent = _frequent(texts.select("text_key", "data"), SHARES * docs.count() // n)
    shared = (
        texts.select("text_key", "data").mapInArrow(_fingerprints(n, frequent), DEALT)
        .repartitionById(n, "part").mapInArrow(_shared(n, frequent), DEALT)
        .repartitionById(n, "part").mapInArrow(_by_text, "text_key bigint, prints binary")
        .join(firsts, "text_key")
    )
    # Copies have other ids than the first, so a text with many copies is no hot key.
    stretches = (
        spread.join(shared, ["text_key", "id_key"]).dropDuplicates(["text_key", "id_key"])
        .select("text_key", "id_key", "prints", "doc")
    )
    cut_out = _stretches(n, frequent)
    spans = (
        stretches.mapInArrow(lambda batches: _packed(n, cut_out(_texts(text_col, batches))), PACKED)
        .repartitionById(n, "part")
        .mapInArrow(lambda batches: _repeats(_unpacked(batches)), "text_key bigint, id_key bigint, start int, end int")
        .groupBy("text_key", "id_key")
        .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    )
    copies = (
        texts.select("text_key", "id_key", F.octet_length("data").alias("size"))
        .join(firsts.withColumnRenamed("id_key", "first"), "text_key")
        .where("id_key > first").distinct()
        .select("text_key", "id_key", F.array(F.lit(0)).alias("starts"), F.array("size").alias("ends"))
    )
    return spread.join(spans.union(copies), ["text_key", "id_key"], "left")


def _frequent(texts: DataFrame, share: int) -> np.ndarray:
    """The fingerprints that about ``share`` texts have or more, sorted, judged by a sample."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = dict(zip(batch.column(0).to_pylist(), batch.column(1)))
            found = [np.unique(_prints(np.frombuffer(data.as_buffer(), np.uint8))) for data in texts.values()]
            values, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], names=["print", "n"])

    sample = texts.where(F.pmod("text_key", F.lit(max(1, share // FREQUENT))) == 0)
    found = (
        sample.mapInArrow(counts, "print bigint, n bigint")
        .groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT)
        .select("print").collect()  # as many for each task as a text has, at most
    )
    return np.sort(np.array([row[0] for row in found], np.int64).view(np.uint64))


def _among(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``chosen``."""
    if not len(chosen):
        return np.zeros(len(values), bool)
    return chosen[np.minimum(np.searchsorted(chosen, values), len(chosen) - 1)] == values


def _grams(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on."""
    # Hashes of 1, 2, 4, ... bytes, put together to the length.
    power, size, hashes = FACTOR, 1, (data.astype(np.uint64) + np.uint64(1)) * FACTOR
    hashes ^= hashes >> np.uint64(29)
    result, done = None, 0
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                part = hashes[done:]
                result = part if result is None else result[: len(part)] * power + part
                done += size
            if done == length:
                break
            hashes = hashes[:-size] * power + hashes[size:]
            power, size = power * power, 2 * size
        result = result[: len(data) - length + 1].copy()
        result ^= result >> np.uint64(32)
        result *= FACTOR
    return result


def _prints(data: np.ndarray) -> np.ndarray:
    """The fingerprint of the ``LENGTH`` bytes from each position on."""
    smallest, size, reach = _grams(data, GRAM), 1, LENGTH - GRAM + 1
    while size < reach:
        step = min(size, reach - size)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        size += step
    return smallest


def _runs(values: np.ndarray) -> np.ndarray:
    """Where a value begins that differs from the one before."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]])


def _neighbours(owners: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring positions of one owner: the owner, the first and the last position."""
    begins = np.flatnonzero(np.r_[True, (positions[1:] != positions[:-1] + 1) | (owners[1:] != owners[:-1])])
    return owners[begins], positions[begins], positions[np.r_[begins[1:], len(positions)] - 1]


def _places(
    prints: np.ndarray, owners: np.ndarray, n_parts: int, frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The task that compares a fingerprint, and 32 bits that tell it from others there.

    The more tasks, the fewer fingerprints meet in one, so chance meetings stay as
    rare in a large corpus; they only cost a comparison.  Frequent fingerprints are
    spread by the texts that own them.
    """
    with np.errstate(over="ignore"):
        spread = np.where(_among(prints, frequent), prints + owners.view(np.uint64), prints)
    return (spread % np.uint64(n_parts)).astype(np.int32), (prints >> np.uint64(32)).astype(np.uint32)


def _dealt(parts: np.ndarray, owners: np.ndarray, values: np.ndarray, n_parts: int) -> pa.RecordBatch:
    order = np.argsort(parts, kind="stable")
    bounds = np.searchsorted(parts[order], np.arange(n_parts + 1))
    rows = [(part, order[a:b]) for part, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([part for part, _ in rows], pa.int32()),
            pa.array([owners[chosen].tobytes() for _, chosen in rows], pa.binary()),
            pa.array([values[chosen].tobytes() for _, chosen in rows], pa.binary()),
        ],
        names=["part", "text_keys", "prints"],
    )


def _fingerprints(n_parts: int, frequent: np.ndarray):
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, keys, seen = [], [], set()
            for key, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                if key not in seen:
                    seen.add(key)
                    values = _prints(np.frombuffer(data.as_buffer(), np.uint8))
                    found.append(values[_runs(values)])
                    keys.append(np.full(len(found[-1]), key))
            values, owners = np.concatenate(found or [np.zeros(0, np.uint64)]), np.concatenate(keys or [np.zeros(0, np.int64)])
            parts, values = _places(values, owners, n_parts, frequent)
            yield _dealt(parts, owners, values, n_parts)

    return fingerprints


def _shared(n_parts: int, frequent: np.ndarray):
    """The fingerprints that several texts have, packed for the tasks of those texts."""
    always = np.unique(frequent >> np.uint64(32))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, values = [], []
        for batch in batches:
            for part, keys, prints in zip(*(column.to_pylist() for column in batch.columns)):
                owners.append(np.frombuffer(keys, np.int64))
                values.append(np.frombuffer(prints, np.uint32).astype(np.uint64) | np.uint64(part << 32))
        if owners:
            owner, value = _sorted_by(np.concatenate(values), np.concatenate(owners))[::-1]
            starts = _runs(value)
            several = np.minimum.reduceat(owner, starts) < np.maximum.reduceat(owner, starts)
            several |= _among(value[starts] & np.uint64(2**32 - 1), always)
            chosen = np.repeat(several, np.diff(np.r_[starts, len(value)]))
            owner, value = owner[chosen], value[chosen]
            yield _dealt(owner % n_parts, owner, value.astype(np.uint32), n_parts)

    return shared


def _by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All shared fingerprints of each text in one row."""
    owners, values = [], []
    for batch in batches:
        owners += [np.frombuffer(keys, np.int64) for keys in batch.column(1).to_pylist()]
        values += [np.frombuffer(prints, np.uint32) for prints in batch.column(2).to_pylist()]
    if owners:
        owner, value = _sorted_by(np.concatenate(owners), np.concatenate(values))
        starts = _runs(owner)
        prints = [part.tobytes() for part in np.split(value, starts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(owner[starts]), pa.array(prints, pa.binary())], names=["text_key", "prints"])


def _sorted_by(keys: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    return keys[order], others[order]


def _stretches(n_parts: int, frequent: np.ndarray):
    """The bytes of all strings with a shared fingerprint, in runs of one fingerprint.

    Strings with a frequent fingerprint go singly, as hashes.
    """

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            single: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            keys = [batch.column(name).to_numpy() for name in ("text_key", "id_key")]
            for number, (text, prints) in enumerate(zip(batch.column("data"), batch.column("prints"))):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                values = _prints(data)
                starts = _runs(values)
                ends = np.r_[starts[1:], len(values)]
                short = (values[starts] >> np.uint64(32)).astype(np.uint32)
                often = _among(values[starts], frequent)
                if often.any():
                    at = np.flatnonzero(np.repeat(often, ends - starts))
                    single.append((_grams(data, LENGTH)[at], np.full(len(at), number), at))
                chosen = np.isin(short, np.frombuffer(prints.as_buffer(), np.uint32)) & ~often
                begins, sizes = starts[chosen], (ends - starts)[chosen] + LENGTH - 1
                shift = begins - (np.cumsum(sizes) - sizes)  # from a byte's place among the stretches to that in the text
                pieces = data[np.arange(sizes.sum()) + np.repeat(shift, sizes)]
                found.append((values[begins].view(np.int64), np.full(len(begins), number), begins, sizes, pieces))
            if found:
                value, row, begins, sizes, pieces = map(np.concatenate, zip(*found))
                found.clear()
                bounds = np.r_[0, np.cumsum(sizes)].astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(pieces)])
                columns = [pa.array(column) for column in (value, *(key[row] for key in keys), begins)]
                yield pa.RecordBatch.from_arrays([*columns, data], schema=STRETCHES)
            if single:
                yield from _single_strings(*map(np.concatenate, zip(*single)), *keys)

    return stretches


def _texts(text_col: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of whole documents, expanded, with their keys and fingerprints, about ``TEXT_BYTES`` at a time."""
    for batch in batches:
        keys = batch.select(["text_key", "id_key", "prints"])
        data, size, done = [], 0, 0
        for text in batch.column("doc").field(text_col):
            data.append(_expanded(text.as_py()))
            size += len(data[-1])
            if size >= TEXT_BYTES or done + len(data) == len(batch):
                yield keys.slice(done, len(data)).append_column("data", pa.array(data, pa.binary()))
                data, size, done = [], 0, done + len(data)


def _packed(n_parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches by the task that compares them, compressed together."""
    for batch in batches:
        parts = batch.column("print").to_numpy().view(np.uint64) % np.uint64(n_parts)
        order = np.argsort(parts, kind="stable")
        # Only single strings are compared by what stands in ``print``; of others, ``_shares`` needs a byte.
        prints = pc.if_else(pc.is_null(batch.column("data")), batch.column("print"), pc.bit_wise_and(batch.column("print"), 255 << 24))
        rows = batch.set_column(0, STRETCHES.field("print"), prints).take(pa.array(order))
        bounds = np.searchsorted(parts[order], np.arange(n_parts + 1))
        packed = {part: _compressed(rows.slice(a, b - a).serialize()) for part, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b}
        yield pa.RecordBatch.from_arrays(
            [pa.array(packed.keys(), pa.int32()), pa.array(packed.values(), pa.binary())], names=["part", "packed"]
        )


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column("packed"):
            yield pa.ipc.read_record_batch(pa.py_buffer(_expanded(packed.as_py())), STRETCHES)


def _single_strings(
    hashes: np.ndarray, rows: np.ndarray, at: np.ndarray, text_keys: np.ndarray, id_keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """The earliest of equal strings by their hashes, and the others as known repeats."""

    def batch(prints: np.ndarray, rows: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(column) for column in (prints, text_keys[rows], id_keys[rows], places)]
        return pa.RecordBatch.from_arrays([*columns, pa.nulls(len(rows), pa.binary())], schema=STRETCHES)

    repeated = _have_earlier(hashes, id_keys[rows])
    first = ~repeated
    yield batch(hashes[first].view(np.int64), rows[first], at[first])
    if repeated.any():
        owners, starts, lasts = _neighbours(rows[repeated], at[repeated])
        yield batch(text_keys[owners], owners, starts | lasts + LENGTH << 32)


def _have_earlier(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which values also occur with a smaller id."""
    order = np.argsort(values)
    runs = _runs(values[order])
    earliest = np.minimum.reduceat(ids[order], runs)
    found = np.zeros(len(values), bool)
    found[order] = np.repeat(earliest, np.diff(np.r_[runs, len(values)])) < ids[order]
    return found


def _strings(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every string in ``rows``, the row that has it, and where in its bytes."""
    alone = rows.column("data").is_null().to_numpy(zero_copy_only=False)
    value, row = rows.column("print").to_numpy()[alone].view(np.uint64), np.flatnonzero(alone)
    offset = np.zeros(len(row), np.int64)
    if not alone.all():
        pieces = rows.column("data").drop_null().to_pylist()
        sizes = np.array([len(piece) for piece in pieces])
        hashes = _grams(np.frombuffer(b"".join(pieces), np.uint8), LENGTH)
        # Strings that begin in one stretch and end in the next are none.
        piece = np.repeat(np.arange(len(pieces)), sizes - LENGTH + 1)
        first = np.cumsum(sizes) - sizes
        strings_before = np.cumsum(sizes - LENGTH + 1) - (sizes - LENGTH + 1)
        within = np.arange(len(piece)) - strings_before[piece]
        value = np.r_[value, hashes[first[piece] + within]]
        row, offset = np.r_[row, np.flatnonzero(~alone)[piece]], np.r_[offset, within]
    return value, row, offset


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the strings that a document with a smaller id has as well."""
    received: list[pa.RecordBatch] = []
    for batch in batches:
        place = batch.column("place").to_numpy()
        known = pa.array(place >> 32 > 0)
        repeats = batch.filter(known)
        ends = repeats.column("place").to_numpy()
        yield _spans(repeats.column("text_key"), repeats.column("id_key"), ends & 2**32 - 1, ends >> 32)
        received.append(batch.filter(pc.invert(known)))
    for rows in _shares(received):
        text_key, id_key, start = (rows.column(name).to_numpy() for name in ("text_key", "id_key", "place"))
        value, row, offset = _strings(rows)
        repeated = _have_earlier(value, id_key[row])
        if repeated.any():
            owner, begin, last = _neighbours(row[repeated], offset[repeated])
            yield _spans(
                pa.array(text_key[owner]), pa.array(id_key[owner]), start[owner] + begin, start[owner] + last + LENGTH
            )


def _shares(received: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows in shares of about ``STRETCH_BYTES``; equal strings have equal fingerprints, so they stay together."""
    received = pa.Table.from_batches(received, STRETCHES).combine_chunks().to_batches()
    n = 1 + sum(rows.nbytes for rows in received) // STRETCH_BYTES
    shares = [(rows.column("print").to_numpy() >> 24 & 255) % n for rows in received]
    for number in range(min(n, 256)):
        chosen = [rows.filter(pa.array(share == number)) for rows, share in zip(received, shares)]
        if any(map(len, chosen)):
            yield pa.concat_batches(chosen)


def _spans(text_keys: pa.Array, id_keys: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [text_keys, id_keys, pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32))],
        names=["text_key", "id_key", "start", "end"],
    )
