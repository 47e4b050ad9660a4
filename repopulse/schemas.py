"""Declared schemas of the landing and bronze tables.

Column lists are in landing-file order.  Bronze tables carry the landing
columns plus ``source_file``, the landing file a row came from.
"""

from __future__ import annotations

# Landing CSV columns per entity, in file order.
REPOSITORY_COLUMNS = (
    "full_name", "name", "owner_login", "description", "language",
    "created_at", "updated_at", "pushed_at",
    "stargazers_count", "watchers_count", "forks_count", "open_issues_count", "size",
    "default_branch", "has_wiki", "has_pages", "archived", "disabled",
    "license_name", "topics", "network_count", "subscribers_count",
)
REPOSITORY_DAILY_COLUMNS = REPOSITORY_COLUMNS + ("snapshot_date",)
COMMIT_COLUMNS = (
    "repo_full_name", "sha", "author_login", "author_date",
    "committer_login", "committer_date", "message",
)
PULL_REQUEST_COLUMNS = (
    "repo_full_name", "pr_number", "title", "state", "user_login",
    "created_at", "updated_at", "closed_at", "merged_at", "draft",
    "comments", "review_comments", "labels",
)
ISSUE_COLUMNS = (
    "repo_full_name", "issue_number", "title", "state", "user_login",
    "created_at", "updated_at", "closed_at", "comments", "labels", "is_pull_request",
)

LANDING_COLUMNS = {
    "repositories": REPOSITORY_DAILY_COLUMNS,
    "commits": COMMIT_COLUMNS,
    "pull_requests": PULL_REQUEST_COLUMNS,
    "issues": ISSUE_COLUMNS,
}

# Spark types of the bronze columns.
BRONZE_TYPES = {
    "raw_repositories": {
        "full_name": "string", "name": "string", "owner_login": "string",
        "description": "string", "language": "string",
        "created_at": "timestamp_ntz", "updated_at": "timestamp_ntz", "pushed_at": "timestamp_ntz",
        "stargazers_count": "bigint", "watchers_count": "bigint", "forks_count": "bigint",
        "open_issues_count": "bigint", "size": "bigint", "default_branch": "string",
        "has_wiki": "boolean", "has_pages": "boolean", "archived": "boolean",
        "disabled": "boolean", "license_name": "string", "topics": "string",
        "network_count": "bigint", "subscribers_count": "bigint", "snapshot_date": "date",
    },
    "raw_commits": {
        "repo_full_name": "string", "sha": "string", "author_login": "string",
        "author_date": "timestamp_ntz", "committer_login": "string",
        "committer_date": "timestamp_ntz", "message": "string",
    },
    "raw_pull_requests": {
        "repo_full_name": "string", "pr_number": "bigint", "title": "string",
        "state": "string", "user_login": "string", "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz", "closed_at": "timestamp_ntz",
        "merged_at": "timestamp_ntz", "draft": "boolean", "comments": "bigint",
        "review_comments": "bigint", "labels": "string",
    },
    "raw_issues": {
        "repo_full_name": "string", "issue_number": "bigint", "title": "string",
        "state": "string", "user_login": "string", "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz", "closed_at": "timestamp_ntz",
        "comments": "bigint", "labels": "string", "is_pull_request": "string",
    },
}

# Keys and load strategies of the bronze tables.
BRONZE_KEYS = {
    "raw_repositories": ("full_name",),
    "raw_commits": ("sha",),
    "raw_pull_requests": ("repo_full_name", "pr_number"),
    "raw_issues": ("repo_full_name", "issue_number"),
}
BRONZE_STRATEGIES = {
    "raw_repositories": "replace",
    "raw_commits": "append_new",
    "raw_pull_requests": "append_new",
    "raw_issues": "append_new",
}
BRONZE_ENTITIES = {
    "raw_repositories": "repositories",
    "raw_commits": "commits",
    "raw_pull_requests": "pull_requests",
    "raw_issues": "issues",
}

# Other names of columns in landing files, the preferred one first; a tuple joins columns with '/'.
COLUMN_ALIASES = {
    "raw_repositories": {"license_name": ("license_name", "license_spdx_id", "license_key", "license")},
    "raw_pull_requests": {
        "repo_full_name": ("repo_full_name", "full_name", ("owner_login", "repo_name")),
        "user_login": ("user_login", "author_login", "login"),
    },
}


def ddl(table: str, with_source_file: bool = True) -> str:
    """Spark DDL schema string of a bronze table."""
    cols = [f"`{c}` {t}" for c, t in BRONZE_TYPES[table].items()]
    if with_source_file:
        cols.append("`source_file` string")
    return ", ".join(cols)
