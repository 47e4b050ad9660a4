"""Landed payloads are either flattened or set aside, and none is lost."""

from __future__ import annotations

import datetime as dt

from repopulse.operators import flatten

# Made-up responses: the first three are valid objects, the rest are not.
PAYLOADS = [
    '{"number": 1, "user": {"login": "ann"}, "comments": 2}',
    '{"number": 2, "user": "bob", "comments": "x"}',
    ' {"number": 3} \n',
    '{"number": 4}{"number": 5}',
    '{"number": 6} garbage }',
    '{"number": 7}, {"number": 8}',
    '{"number": 9',
    '[{"number": 10}]',
    "null",
    "",
]


def test_mistyped_fields_keep_their_row_and_damaged_text_is_quarantined(spark):
    rows = [(i, "pulls", "o/n", None, text) for i, text in enumerate(PAYLOADS)]
    payloads = spark.createDataFrame(
        rows, "payload_id long, endpoint string, repo_full_name string, fetched_at timestamp_ntz, payload string"
    )
    flat = {r.payload_id: (r.pr_number, r.user_login, r.comments) for r in flatten.flatten_pull_requests(payloads).collect()}
    assert flat == {0: (1, "ann", 2), 1: (2, "unknown", None), 2: (3, "unknown", 0)}
    invalid = {r.payload_id for r in flatten.invalid_payloads(payloads).collect()}
    assert invalid == set(range(3, len(PAYLOADS)))


def test_the_last_response_of_a_day_is_its_snapshot(spark):
    day = lambda d, h: dt.datetime(2026, 1, d, h)
    # Made-up responses: a later one the same day, a tie, another day and a cut one.
    rows = [
        (1, "repos", "o/r", day(1, 8), '{"full_name": "o/r", "language": "C"}'),
        (2, "repos", "o/r", day(1, 9), '{"full_name": "o/new", "size": 2}'),
        (3, "repos", "o/r", day(1, 9), '{"full_name": "o/r", "size": 3}'),
        (4, "repos", "o/r", day(1, 23), '{"full_name": "o/r"'),
        (5, "repos", "o/r", day(2, 0), '{"full_name": "o/r", "size": 5}'),
        (6, "pulls", "o/r", day(3, 0), '{"full_name": "o/r"}'),
    ]
    payloads = spark.createDataFrame(rows, "payload_id long, endpoint string, repo_full_name string, fetched_at timestamp_ntz, payload string")
    found = flatten.daily_repository_snapshots(payloads).orderBy("snapshot_date").collect()
    assert [(r.snapshot_date.day, r.payload_id, r.full_name, r.size, r.language) for r in found] == [
        (1, 3, "o/r", 3, None), (2, 5, "o/r", 5, None)
    ]
