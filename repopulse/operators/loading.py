"""Bronze load strategies: replace, append-new and upsert by key.

Each strategy is a join that returns the rows to write; the table store
does the writing.  Keys compare with plain equality, so a key with a NULL
part never matches a stored key: such rows are always added again, as the
warehouse's loader does.  Repeats inside one batch are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SHORT_HASHES = 2**22


def likely_matches(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` without most of those whose key ``others`` don't have.

    Put before a join of a large stored table with the few rows of a run, so that little of
    the table is shuffled.  The keys of ``others`` go to all tasks as short hashes, never more
    than ``SHORT_HASHES``, each with the range of the full hashes it stands for: mostly a single
    one, so that a large run lets few other rows pass.  Some still do by chance, so an exact
    comparison must follow.
    """
    types = rows.select(*keys).schema
    full = F.xxhash64(*[F.col(field.name).cast(field.dataType) for field in types])
    short = F.pmod("_hash", F.lit(SHORT_HASHES))
    known = others.select(full.alias("_hash")).groupBy(short.alias("_short")).agg(
        F.min("_hash").alias("_least"), F.max("_hash").alias("_greatest")
    )
    same = (short == F.col("_short")) & F.col("_hash").between(F.col("_least"), F.col("_greatest"))
    return rows.withColumn("_hash", full).join(F.broadcast(known), same, "left_semi").drop("_hash")


def _complete(keys: Sequence[str]):
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def _stored_keys(existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    return existing.select(*keys).where(_complete(keys)).distinct()


def _unmatched(rows: DataFrame, other_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key matches none of ``other_keys``.

    Rows with a NULL key part never match, so they bypass the join: a large
    share of NULL keys would otherwise all hash into one join partition.
    """
    complete = _complete(keys)
    joined = rows.where(complete).join(other_keys, list(keys), "left_anti")
    return joined.unionByName(rows.where(~complete))


def new_rows(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key has a NULL part or is not stored yet.

    A left anti join against the distinct stored keys that may be incoming: the
    incoming side is never deduplicated, and stored rows are untouched.
    """
    return _unmatched(incoming, _stored_keys(likely_matches(existing.select(*keys), incoming, keys), keys), keys)


def append_new(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table after appending new keys: stored rows plus ``new_rows``."""
    return existing.unionByName(new_rows(existing, incoming, keys).select(*existing.columns))


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table after an upsert: stored rows whose key is not incoming, then
    every incoming row.  A stored row with a NULL key part always survives."""
    survivors = _unmatched(existing, _stored_keys(incoming, keys), keys)
    return survivors.unionByName(incoming.select(*existing.columns))
