"""The report counts the failures that the single checks list."""

from __future__ import annotations

from repopulse.operators import quality
from repopulse.operators.quality import Assertion


def test_failures_of_column_checks(spark):
    tables = {
        "days": spark.createDataFrame(
            [(1, True, "a"), (1, True, None), (2, None, "b"), (2, False, "c"), (None, False, "c"), (None, True, "c")],
            "number int, flag boolean, name string",
        ),
        "nothing": spark.createDataFrame([], "name string"),
    }
    expected = {
        ("unique", "days", "number"): 2, ("not_null", "days", "number"): 2, ("accepted_values", "days", "number"): 1,
        ("accepted_values", "days", "flag"): 1, ("not_null", "days", "name"): 1,
        ("unique", "nothing", "name"): 0, ("not_null", "nothing", "name"): 0,
    }
    values = {"number": (1, 3), "flag": (True,)}
    assertions = [
        Assertion(*check, values.get(check[2], ()) if check[0] == "accepted_values" else ()) for check in expected
    ]
    found = quality.quality_report(tables, assertions).collect()
    assert {tuple(row)[:3]: row.failures for row in found} == expected
    assert all(row.passed == (row.failures == 0) for row in found)


def test_each_table_is_scanned_once_for_its_columns(spark, tmp_path):
    spark.range(9).selectExpr("id", "id % 2 AS half").write.parquet(str(tmp_path / "t"))
    checks = [Assertion(name, "t", column) for name in ("unique", "not_null") for column in ("id", "half")]
    report = quality.quality_report({"t": spark.read.parquet(str(tmp_path / "t"))}, checks)
    assert report._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert [row.failures for row in report.orderBy("check_name", "column_name").collect()] == [0, 0, 2, 0]
