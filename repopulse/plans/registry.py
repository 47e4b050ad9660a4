"""Job names to job functions, for the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from repopulse.plans import checks, landing, loads, models, pipeline, reports

Job = Callable[[SparkSession, str], DataFrame]


def _takes_a_folder(function: Callable) -> bool:
    return function.__code__.co_varnames[:2] in (("spark", "data_dir"), ("spark", "folder"))


# Every public function of these modules that takes a session and a folder of tables or files.
JOBS: dict[str, Job] = {
    name: function
    for module in (checks, landing, loads, models, pipeline, reports)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_") and _takes_a_folder(function)
}
