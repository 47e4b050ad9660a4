"""Landing-file names and their processing order.

Landing files are named ``<folder>/raw_<entity>_history.csv`` or
``<folder>/raw_<entity>_YYYY-MM-DD.csv``.  They are processed history first,
then by date; on one date regular folders come before ``incremental/`` and ``updates/`` comes last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HISTORY_BATCH = "history"
INCREMENTAL_FOLDER = "incremental"
UPDATES_FOLDER = "updates"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Text after the last ``'/'`` of a path."""
    return F.substring_index(_col(path), "/", -1)


def file_folder(path: Column | str) -> Column:
    """Text before the first ``'/'`` of a relative landing path."""
    return F.substring_index(_col(path), "/", 1)


def file_batch(path: Column | str) -> Column:
    """``'history'`` or the ``YYYY-MM-DD`` day a landing file names.

    The batch is the text after the file name's last ``'_'`` and before its
    ``.csv`` suffix.
    """
    name = file_name(path)
    stem = F.regexp_replace(name, r"\.csv$", "")
    return F.substring_index(stem, "_", -1)


def file_order(path: Column | str) -> Column:
    """Sortable processing rank of a landing file (a long).

    History files rank 0; a dated file ranks ``YYYYMMDD * 10`` plus one for
    the incremental folder or two for the updates folder, so on one date regular folders come first.
    Names without a recognisable batch sort after everything else.
    """
    batch = file_batch(path)
    day = F.try_to_date(batch, "yyyy-MM-dd")
    folder = file_folder(path)
    folder_rank = F.when(folder == INCREMENTAL_FOLDER, 1).when(folder == UPDATES_FOLDER, 2).otherwise(0)
    day_rank = (
        F.when(batch == HISTORY_BATCH, F.lit(0))
        .when(day.isNotNull(), F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day))
        .otherwise(F.lit(99999999))
    )
    return day_rank.cast("long") * 10 + folder_rank
