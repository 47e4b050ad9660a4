"""Flattening landed API payloads into the landing-file columns.

Payloads arrive as JSON text, one object per row, with many fields beyond
the ones used.  ``from_json`` with a declared schema parses only those
fields (the rest are skipped by the streaming parser), and
``json_object_keys`` tells a key that is absent from one that is null,
since the extractor's defaults apply only to absent keys.  Payloads that
are not one valid JSON object are set aside by ``invalid_payloads``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions import cut
from repopulse.schemas import REPOSITORY_COLUMNS

# Placeholder login the extractors write when an account is missing.
MISSING_LOGIN = "unknown"
TITLE_LENGTH = 300
MESSAGE_LENGTH = 300
DESCRIPTION_LENGTH = 500

ENDPOINTS = {
    "repositories": "repos",
    "commits": "commits",
    "pull_requests": "pulls",
    "issues": "issues",
}

_LOGIN = "struct<login: string>"
PAYLOAD_SCHEMAS = {
    "repos": (
        "full_name string, name string, description string, language string, "
        "created_at string, updated_at string, pushed_at string, default_branch string, "
        f"owner {_LOGIN}, license struct<spdx_id: string>, "
        "stargazers_count bigint, watchers_count bigint, forks_count bigint, "
        "open_issues_count bigint, size bigint, network_count bigint, subscribers_count bigint, "
        "has_wiki boolean, has_pages boolean, archived boolean, disabled boolean, "
        "topics array<string>"
    ),
    "commits": (
        f"sha string, author {_LOGIN}, committer {_LOGIN}, "
        "commit struct<author: struct<date: string>, committer: struct<date: string>, message: string>"
    ),
    "pulls": (
        f"number bigint, title string, state string, user {_LOGIN}, "
        "created_at string, updated_at string, closed_at string, merged_at string, "
        "draft boolean, comments bigint, review_comments bigint, labels array<struct<name: string>>"
    ),
    "issues": (
        f"number bigint, title string, state string, user {_LOGIN}, "
        "created_at string, updated_at string, closed_at string, "
        "comments bigint, labels array<struct<name: string>>"
    ),
}

_CORRUPT = "_corrupt_record"
# Strict JSON: no single quotes, no NaN or Infinity.
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _is_object() -> Column:
    """The payload is one complete JSON object.

    It parses strictly and has keys, also where text after it would show: as a
    value of an object and as an element of an array.
    """
    text = F.col("payload")
    strict = F.from_json(text, f"{_CORRUPT} string", _PARSE_OPTIONS)
    as_value = F.concat(F.lit('{"p":'), text, F.lit("}"))
    as_element = F.concat(F.lit('{"p":['), text, F.lit("]}"))
    keys = [F.json_object_keys(t).isNotNull() for t in (text, as_value, as_element)]
    return F.coalesce(strict[_CORRUPT].isNull() & keys[0] & keys[1] & keys[2], F.lit(False))


def parse_payloads(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Rows of one endpoint with the parsed object ``j``, its top-level key
    list ``keys`` and a ``valid`` flag."""
    # A field of another type than declared becomes NULL, its row stays.
    parsed = F.from_json("payload", PAYLOAD_SCHEMAS[endpoint], _PARSE_OPTIONS)
    keys = F.json_object_keys(F.col("payload"))
    return (
        payloads.where(F.col("endpoint") == endpoint)
        .select("payload_id", "endpoint", "repo_full_name", "fetched_at", "payload",
                parsed.alias("j"), keys.alias("keys"), _is_object().alias("valid"))
    )


def invalid_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that are not one valid JSON object, with their length."""
    return payloads.where(~_is_object()).select(
        "payload_id",
        "endpoint",
        "repo_full_name",
        "fetched_at",
        F.char_length("payload").cast("long").alias("length"),
    )


def _has(key: str) -> Column:
    return F.array_contains(F.col("keys"), key)


def _default_if_absent(key: str, default) -> Column:
    """The parsed value; ``default`` only when the key is absent (a null stays)."""
    return F.when(_has(key), F.col(f"j.{key}")).otherwise(F.lit(default))


def _login(path: str) -> Column:
    return F.coalesce(F.col(path), F.lit(MISSING_LOGIN))


def _label_names() -> Column:
    names = F.transform(F.col("j.labels"), lambda label: F.coalesce(label["name"], F.lit("")))
    return F.coalesce(F.to_json(names), F.lit("[]"))


def flatten_repositories(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """22 repository landing columns (plus ``payload_id`` and the payload columns of ``keep``)."""
    p = parse_payloads(payloads, "repos").where("valid")
    counters = ("stargazers_count", "watchers_count", "forks_count", "open_issues_count", "size")
    flags = ("has_wiki", "has_pages", "archived", "disabled")
    return p.select(
        "payload_id",
        F.col("j.full_name").alias("full_name"),
        F.col("j.name").alias("name"),
        F.col("j.owner.login").alias("owner_login"),
        F.coalesce(cut("j.description", DESCRIPTION_LENGTH), F.lit("")).alias("description"),
        F.col("j.language").alias("language"),
        F.col("j.created_at").alias("created_at"),
        F.col("j.updated_at").alias("updated_at"),
        F.col("j.pushed_at").alias("pushed_at"),
        *[_default_if_absent(c, 0).cast("long").alias(c) for c in counters],
        F.col("j.default_branch").alias("default_branch"),
        *[_default_if_absent(c, False).cast("boolean").alias(c) for c in flags],
        F.coalesce(F.col("j.license.spdx_id"), F.lit("Unknown")).alias("license_name"),
        F.when(_has("topics"), F.to_json(F.col("j.topics"))).otherwise(F.lit("[]")).alias("topics"),
        _default_if_absent("network_count", 0).cast("long").alias("network_count"),
        _default_if_absent("subscribers_count", 0).cast("long").alias("subscribers_count"),
        *keep,
    )


def daily_repository_snapshots(payloads: DataFrame) -> DataFrame:
    """One snapshot per repository and day: its last response of that day, taken whole.

    The repository is the one that was asked for, and the day that of the answer.  Of
    responses at one time, the greatest ``payload_id`` counts.
    """
    rows = flatten_repositories(payloads, keep=("repo_full_name", "fetched_at"))
    columns = ["payload_id", *REPOSITORY_COLUMNS]
    last = F.max_by(F.struct(*columns), F.struct("fetched_at", "payload_id")).alias("last")
    by_day = rows.groupBy("repo_full_name", F.to_date("fetched_at").alias("snapshot_date")).agg(last)
    return by_day.select("repo_full_name", "snapshot_date", "last.*")


def flatten_commits(payloads: DataFrame) -> DataFrame:
    """Seven commit landing columns (plus ``payload_id``).

    The message is cut to 300 characters first, then each line feed becomes
    a space; carriage returns stay.
    """
    p = parse_payloads(payloads, "commits").where("valid")
    message = cut(F.coalesce(F.col("j.commit.message"), F.lit("")), MESSAGE_LENGTH)
    return p.select(
        "payload_id",
        "repo_full_name",
        F.col("j.sha").alias("sha"),
        _login("j.author.login").alias("author_login"),
        F.col("j.commit.author.date").alias("author_date"),
        _login("j.committer.login").alias("committer_login"),
        F.col("j.commit.committer.date").alias("committer_date"),
        F.translate(message, "\n", " ").alias("message"),
    )


def flatten_pull_requests(payloads: DataFrame) -> DataFrame:
    """Thirteen pull-request landing columns (plus ``payload_id``)."""
    p = parse_payloads(payloads, "pulls").where("valid")
    return p.select(
        "payload_id",
        "repo_full_name",
        F.col("j.number").alias("pr_number"),
        F.coalesce(cut("j.title", TITLE_LENGTH), F.lit("")).alias("title"),
        F.col("j.state").alias("state"),
        _login("j.user.login").alias("user_login"),
        F.col("j.created_at").alias("created_at"),
        F.col("j.updated_at").alias("updated_at"),
        F.col("j.closed_at").alias("closed_at"),
        F.col("j.merged_at").alias("merged_at"),
        _default_if_absent("draft", False).cast("boolean").alias("draft"),
        _default_if_absent("comments", 0).cast("long").alias("comments"),
        _default_if_absent("review_comments", 0).cast("long").alias("review_comments"),
        _label_names().alias("labels"),
    )


def flatten_issues(payloads: DataFrame) -> DataFrame:
    """Eleven issue landing columns (plus ``payload_id``); an issue is a pull
    request when its object has a ``pull_request`` key, whatever the value."""
    p = parse_payloads(payloads, "issues").where("valid")
    return p.select(
        "payload_id",
        "repo_full_name",
        F.col("j.number").alias("issue_number"),
        F.coalesce(cut("j.title", TITLE_LENGTH), F.lit("")).alias("title"),
        F.col("j.state").alias("state"),
        _login("j.user.login").alias("user_login"),
        F.col("j.created_at").alias("created_at"),
        F.col("j.updated_at").alias("updated_at"),
        F.col("j.closed_at").alias("closed_at"),
        _default_if_absent("comments", 0).cast("long").alias("comments"),
        _label_names().alias("labels"),
        _has("pull_request").alias("is_pull_request"),
    )


FLATTENERS = {
    "repositories": flatten_repositories,
    "commits": flatten_commits,
    "pull_requests": flatten_pull_requests,
    "issues": flatten_issues,
}
