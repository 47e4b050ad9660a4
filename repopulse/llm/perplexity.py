"""Quality of documents by Kneser-Ney models of trusted and of toxic text.

A model predicts each UTF-8 byte from the four before it, with interpolated
modified Kneser-Ney smoothing.  Spark counts the five-byte strings ("grams") of all
documents and how many of each are in trusted and in toxic ones, and prices every gram
once for both models, by joins and windows over the table of distinct grams.  Documents then get the sum of their grams'
log-probabilities.  The most frequent grams, ``COMMON`` at most, are summed where the
document lies; the others are joined with the table of prices.

A document is kept if its perplexity is no higher than a quantile of trusted documents in
its language.  One trusted document in ``HOLD_OUT`` is kept from the model and sets these
quantiles, as a model knows its own texts too well.  Languages without such documents share
the quantile of all.

A few toxic words hardly change the mean of a long text.  So a document must also have
no short stretch that the toxic model finds much likelier than the trusted one does: its
highest log-ratio over ``STRETCH`` blocks of ``BLOCK`` bytes may not exceed the same
quantile of the documents held out, in all languages together.

Odd input: a null or empty text is scored on its end mark alone; a null language is a
language; without any document held out everything is kept; rows that share a
document id and a language are scored as one document; a document listed as trusted and
as toxic counts as toxic; without toxic documents only the perplexity decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.llm.packed_terms import slices
from repopulse.session import work_dir

ORDER = 5
QUANTILE = 0.995
HOLD_OUT = 5
COMMON = 1 << 21
# Ids that are sent to every executor at most, about 64 MB; more are joined by a shuffle.
BROADCAST_IDS = 1 << 22
# Bytes of text that a task counts or scores at once; larger slices have fewer distinct grams in all, but take more memory.
SLICE = 1 << 21
SCORED = 1 << 19
BLOCK = 8
STRETCH = 3


def judge_documents(
    docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE, toxic_ids: DataFrame | None = None
) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, its ``threshold``, ``kept``, ``suspicion`` and its ``suspicion_limit``.

    ``docs`` has the columns ``doc_id``, ``text`` and ``lang``; ``trusted_ids`` and
    ``toxic_ids`` list the documents to learn from as ``doc_id``.
    """
    read, path = docs.sparkSession.read, work_dir(docs.sparkSession, "perplexity")
    marked = mark_labelled(docs, trusted_ids, trusted_ids.limit(0) if toxic_ids is None else toxic_ids)
    count_grams(marked).write.parquet(f"{path}/grams")
    price_grams(read.parquet(f"{path}/grams")).write.parquet(f"{path}/prices")
    score_documents(marked, read.parquet(f"{path}/prices")).write.parquet(f"{path}/scores")
    scored = read.parquet(f"{path}/scores")

    def limit(score: str) -> Column:
        return F.percentile_approx(score, F.lit(quantile), F.lit(10_000))

    held_out = scored.where("held_out")
    by_language = held_out.groupBy(F.col("lang").alias("language")).agg(limit("perplexity").alias("threshold"))
    overall = held_out.agg(limit("perplexity").alias("overall"), limit("suspicion").alias("suspicion_limit"))  # one row
    threshold = F.coalesce("threshold", "overall")
    usual = F.coalesce(F.col("perplexity") <= threshold, F.lit(True))
    harmless = F.coalesce(F.col("suspicion") <= F.col("suspicion_limit"), F.lit(True))
    return (
        scored.join(by_language, F.col("lang").eqNullSafe(F.col("language")), "left")
        .join(F.broadcast(overall))
        .select(
            "doc_id", "lang", "perplexity", threshold.alias("threshold"), (usual & harmless).alias("kept"),
            "suspicion", "suspicion_limit",
        )
    )


def mark_labelled(docs: DataFrame, trusted_ids: DataFrame, toxic_ids: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``text``, whether a trusted document is ``held_out``, null for others, and ``toxic``."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    ids = trusted_ids.select(doc_id, F.lit(False).alias("toxic")).union(toxic_ids.select(doc_id, F.lit(True)))
    ids = ids.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    held_out = F.when(~F.col("toxic"), F.pmod(F.xxhash64("doc_id"), F.lit(HOLD_OUT)) == 0)
    ids = ids.withColumn("held_out", held_out)
    if ids.count() <= BROADCAST_IDS:  # saves a shuffle of all texts
        ids = F.broadcast(ids)
    return docs.select(doc_id, "lang", "text").join(ids, "doc_id", "left")


def count_grams(marked: DataFrame) -> DataFrame:
    """Every ``gram``, how often it is ``seen``, and how often in ``trusted`` and ``toxic`` documents to learn from."""
    label = F.when(F.col("toxic"), 2).when(~F.col("held_out"), 1).otherwise(0).alias("label")
    counts = marked.select(label, "text").mapInArrow(_count, "gram bigint, label int, n bigint")
    n_with = [F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)) for label in (1, 2)]
    return counts.groupBy("gram").agg(F.sum("n").alias("seen"), n_with[0].alias("trusted"), n_with[1].alias("toxic"))


def price_grams(grams: DataFrame) -> DataFrame:
    """``gram``, ``seen``, ``log_p``, the log-probability of its last byte after the others, and ``suspicion``.

    The suspicion is how much higher the log-probability is in toxic text, and 0 without any.
    """
    models = ["trusted"]
    if "toxic" in grams.columns and grams.agg(F.max("toxic")).first()[0]:
        models.append("toxic")
    # For each length, how often a gram occurs; below the longest, after how many different bytes.
    levels = [grams.select("gram", *models)]
    for size in range(ORDER - 1, 0, -1):
        followed = [F.count_if(F.col(model) > 0).alias(model) for model in models]
        levels.insert(0, levels[0].groupBy(_last(size).alias("gram")).agg(*followed))

    priced = None
    for size, level in enumerate(levels, start=1):
        discounts = _discounts(level, models)
        if priced is None:
            level = level.select("*", *[F.lit(1 / 256).alias(f"shorter_{model}") for model in models])
        else:
            shorter = [F.col(f"p_{model}").alias(f"shorter_{model}") for model in models]
            shorter = priced.select(F.col("gram").alias("suffix"), *shorter)
            level = level.withColumn("suffix", _last(size - 1)).join(shorter, "suffix")
        same_context = Window.partitionBy(F.shiftright("gram", 8))  # 256 rows at most
        chances = []
        for model, discount in zip(models, discounts):
            n, shorter = F.col(model), F.col(f"shorter_{model}")
            total, left = F.sum(n).over(same_context), F.sum(discount).over(same_context)
            p = (n - discount + left * shorter) / F.nullif(total, F.lit(0))
            chances.append(F.coalesce(p, shorter).alias(f"p_{model}"))
        priced = level.select("gram", *chances)
    suspicion = F.log("p_toxic") - F.log("p_trusted") if "toxic" in models else F.lit(0.0)
    return grams.select("gram", "seen").join(priced, "gram").select(
        "gram", "seen", F.log("p_trusted").alias("log_p"), suspicion.alias("suspicion")
    )


def score_documents(marked: DataFrame, prices: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``held_out``, ``perplexity`` per byte and highest ``suspicion`` of every document."""
    # One row for each count that occurs: few, as n different counts take n * n / 2 grams.
    counts = prices.groupBy("seen").count().orderBy(F.desc("seen")).toArrow()
    fitting = counts["seen"].to_numpy()[np.cumsum(counts["count"].to_numpy()) <= COMMON]
    least = int(fitting[-1]) if len(fitting) else 2**63 - 1
    common = prices.where(F.col("seen") >= least).select("gram", "log_p", "suspicion").toArrow()
    order = np.argsort(common["gram"].to_numpy())
    # Sorted, and with a number at the end that is larger than any gram, so that a search always ends at a place.
    shared = marked.sparkSession.sparkContext.broadcast((
        np.append(common["gram"].to_numpy()[order], 2**63 - 1),
        *(np.append(common[name].to_numpy()[order], 0).astype(np.float32) for name in ("log_p", "suspicion")),
    ))

    # Texts under one id have stretches of their own, so a hash of the row tells them apart.
    text_key = F.xxhash64("doc_id", "lang", "text").alias("text_key")
    parts = marked.select("doc_id", "lang", "held_out", text_key, "text").mapInArrow(
        lambda batches: _score(batches, *shared.value),
        "doc_id bigint, lang string, held_out boolean, text_key bigint, gram bigint, known double, size bigint, "
        "highest double, unsettled array<float>, block int",
    )
    is_rare = F.col("suspicion") != 0
    texts = (
        parts.join(prices.select("gram", "log_p", F.col("suspicion").cast("float")), "gram", "left")
        .groupBy("text_key")
        .agg(
            *[F.max(name).alias(name) for name in ("doc_id", "lang", "held_out")],
            F.sum(F.col("known") + F.coalesce("log_p", F.lit(0.0))).alias("log_likelihood"),
            F.sum("size").alias("size"), F.count("highest").alias("copies"), F.max("highest").alias("highest"),
            F.max("unsettled").alias("unsettled"),
            F.collect_list(F.when(is_rare, F.col("block"))).alias("rare_blocks"),
            F.collect_list(F.when(is_rare, F.col("suspicion"))).alias("rare_suspicions"),
        )
        .drop("text_key")
        .mapInArrow(
            _settle,
            "doc_id bigint, lang string, held_out boolean, log_likelihood double, size bigint, suspicion double",
        )
    )
    return texts.groupBy("doc_id", "lang", "held_out").agg(
        F.exp(-F.sum("log_likelihood") / F.sum("size")).alias("perplexity"), F.max("suspicion").alias("suspicion")
    )


def _score(
    batches: Iterator[pa.RecordBatch], grams: np.ndarray, log_p: np.ndarray, suspicion: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """What the common ``grams`` add to each text, and a row for each of its other grams."""
    n_before = 0
    for batch in chain.from_iterable(slices(batch, "text", SCORED) for batch in batches):
        n = len(batch)
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64) + 1
        n_blocks = np.maximum(-(-sizes // BLOCK), STRETCH)
        first_gram, first_block = np.cumsum(sizes) - sizes, np.cumsum(n_blocks) - n_blocks
        sums, blocks, done = np.zeros(n), np.zeros(n_blocks.sum()), 0
        rare_grams, rare_owners, rare_blocks = [], [], []
        for codes, owners in _grams(batch.column("text"), SCORED):
            found = np.searchsorted(grams, codes)
            block = (np.arange(done, done + len(codes)) - first_gram[owners]) // BLOCK
            done += len(codes)
            rare = grams[found] != codes
            sums += np.bincount(owners[~rare], log_p[found[~rare]], n)
            if len(codes):
                place = first_block[owners] + block
                low, high = place[0], place[-1] + 1
                blocks[low:high] += np.bincount(place[~rare] - low, suspicion[found[~rare]], high - low)
            rare_grams.append(codes[rare])
            rare_owners.append(owners[rare])
            rare_blocks.append(block[rare])
        # One row for the document itself, under a number that is no gram, then one for each rare gram.
        rare_owners = np.concatenate([np.zeros(0, np.int64), *rare_owners])
        rare_blocks = np.concatenate([np.zeros(0, np.int64), *rare_blocks])
        highest, unsettled = _stretches(blocks, n_blocks, first_block[rare_owners] + rare_blocks)
        n_rare = len(rare_owners)
        names = ["doc_id", "lang", "held_out"]
        columns = [pa.concat_arrays([column, pa.nulls(n_rare, column.type)]) for column in batch.select(names).columns]
        values = [
            batch.column("text_key").take(pa.array(np.r_[np.arange(n), rare_owners])),
            pa.array(np.concatenate([-1 - np.arange(n_before, n_before + n), *rare_grams])),
            pa.array(np.r_[sums, np.zeros(n_rare)]),
            pa.array(np.r_[sizes, np.zeros(n_rare, np.int64)]),
            pa.concat_arrays([pa.array(highest), pa.nulls(n_rare, pa.float64())]),
            pa.concat_arrays([unsettled, pa.nulls(n_rare, unsettled.type)]),
            pa.concat_arrays([pa.nulls(n, pa.int32()), pa.array(rare_blocks.astype(np.int32))]),
        ]
        names += ["text_key", "gram", "known", "size", "highest", "unsettled", "block"]
        n_before += n
        yield pa.RecordBatch.from_arrays([*columns, *values], names=names)


def _stretches(blocks: np.ndarray, n_blocks: np.ndarray, rare: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The highest stretch without a rare gram of each text, and the sums so far of those with one.

    Stretches that are settled are -inf among the latter, so that they compress well; a
    text without rare grams has null.
    """
    starts = np.cumsum(n_blocks) - n_blocks
    sums, open_ = np.zeros(len(blocks)), np.zeros(len(blocks), bool)
    has_rare = np.zeros(len(blocks), bool)
    has_rare[rare] = True
    for k in range(STRETCH):
        sums[: len(blocks) - k] += blocks[k:]
        open_[: len(blocks) - k] |= has_rare[k:]
    ends = starts + n_blocks
    for k in range(1, STRETCH):  # too near the end of the text to begin a stretch
        sums[ends - k], open_[ends - k] = -np.inf, False
    highest = np.maximum.reduceat(np.where(open_, -np.inf, sums), starts) if len(starts) else np.zeros(0)
    unsettled = np.where(open_, sums, -np.inf).astype(np.float32)
    touched = np.logical_or.reduceat(open_, starts) if len(starts) else np.zeros(0, bool)
    lists = pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(np.where(touched, n_blocks, 0))].astype(np.int32)),
        pa.array(unsettled[np.repeat(touched, n_blocks)]),
        mask=pa.array(~touched),
    )
    return highest, lists


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the rare grams to the stretches that hold them, and take the highest of all."""
    for batch in batches:
        highest = batch.column("highest").to_numpy(zero_copy_only=False).copy()
        copies = batch.column("copies").to_numpy()
        unsettled, blocks, suspicions = (batch.column(name) for name in ("unsettled", "rare_blocks", "rare_suspicions"))
        for i in np.flatnonzero(unsettled.is_valid().to_numpy(zero_copy_only=False)):
            sums = unsettled[i].values.to_numpy().astype(float)
            # Equal rows repeat their rare grams.
            added = np.bincount(blocks[i].values.to_numpy(), suspicions[i].values.to_numpy() / copies[i], len(sums))
            for k in range(STRETCH):
                sums[: len(sums) - k] += added[k:]
            highest[i] = max(highest[i], sums.max())
        columns = batch.select(["doc_id", "lang", "held_out", "log_likelihood", "size"]).columns
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(highest)],
            names=["doc_id", "lang", "held_out", "log_likelihood", "size", "suspicion"],
        )


def _last(size: int) -> Column:
    """The last ``size`` bytes of the gram."""
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1))


def _discounts(level: DataFrame, models: list[str]) -> list[Column]:
    """What smoothing takes from a count of 1, 2, and 3 or more, for each model."""
    counts = level.agg(*[F.count_if(F.col(model) == n) for model in models for n in (1, 2, 3, 4)]).first()
    discounts = []
    for i, model in enumerate(models):
        once, twice, thrice, four = counts[4 * i : 4 * i + 4]
        y = once / max(once + 2 * twice, 1)
        ratios = (twice / max(once, 1), thrice / max(twice, 1), four / max(thrice, 1))
        taken = [min(max(n - (n + 1) * y * ratio, 0.1), n - 0.1) for n, ratio in zip((1, 2, 3), ratios)]
        n = F.col(model)
        discounts.append(F.when(n == 0, 0.0).when(n == 1, taken[0]).when(n == 2, taken[1]).otherwise(taken[2]))
    return discounts


def _grams(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The grams of all texts, from start marks to an end mark, and the text of each, ``size`` at a time."""
    data = [bytes(ORDER - 1) + (text.as_py() or "").encode("utf-8") + b"\0" for text in texts]
    flat = np.frombuffer(b"".join(data), np.uint8)
    owners = np.repeat(np.arange(len(data), dtype=np.int32), [len(text) for text in data])
    for start in range(0, len(flat) - ORDER + 1, size):
        stop = min(start + size, len(flat) - ORDER + 1)
        codes = np.zeros(stop - start, np.int64)
        for offset in range(ORDER):
            codes = codes << 8 | flat[start + offset : stop + offset]
        first, last = owners[start:stop], owners[start + ORDER - 1 : stop + ORDER - 1]
        inside = first == last
        yield codes[inside], first[inside]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(slices(batch, "text", SLICE) for batch in batches):
        labels = batch.column("label").to_numpy()
        for codes, owners in _grams(batch.column("text"), SLICE):
            marked, n = np.unique(codes << 2 | labels[owners], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(marked >> 2), pa.array((marked & 3).astype(np.int32)), pa.array(n)], names=["gram", "label", "n"]
            )
