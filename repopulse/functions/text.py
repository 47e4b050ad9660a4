"""Text expressions: cuts, lenient flags and column resolution by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-cased spellings that mean "true" for free-text flags.
TRUTHY_SPELLINGS = ("true", "t", "1", "yes", "y")


def cut(c: Column | str, n: int) -> Column:
    """First ``n`` characters (Unicode code points); NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col, 1, n)


def is_truthy_flag(c: Column | str) -> Column:
    """True when the lower-cased text is exactly one of the truthy spellings.

    Anything else is false, NULL and empty text included.  White space
    counts, so ``' True'`` is false.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(col.cast("string")).isin(*TRUTHY_SPELLINGS), F.lit(False))


def resolve_column(
    df: DataFrame, candidates: Sequence[str | tuple[str, ...]], dtype: str = "string"
) -> Column:
    """Pick the first candidate column that exists in ``df``, ignoring case.

    A candidate is a column name or a tuple of names whose values are joined
    with ``'/'`` (NULL when any part is NULL); a tuple counts only when all
    of its columns exist.  This chooses a column for the whole DataFrame; it
    is not a per-row fallback.  With no candidate present the result is a
    typed NULL.
    """
    present = {name.lower(): name for name in df.columns}
    for cand in candidates:
        parts = (cand,) if isinstance(cand, str) else tuple(cand)
        if all(p.lower() in present for p in parts):
            cols = [F.col(f"`{present[p.lower()]}`").cast("string") for p in parts]
            # concat is NULL-propagating: one NULL part gives a NULL name.
            value = cols[0] if len(cols) == 1 else F.concat(*_interleave(cols, "/"))
            return value.cast(dtype)
    return F.lit(None).cast(dtype)


def _interleave(cols: list[Column], sep: str) -> list[Column]:
    out: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            out.append(F.lit(sep))
        out.append(c)
    return out
