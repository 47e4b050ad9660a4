"""repopulse: a Spark warehouse for software-repository activity.

Landed API payloads and daily CSV extracts of repositories, commits, pull
requests and issues become bronze tables, cleaned silver tables, a star
schema (dimensions plus a daily activity fact), a weighted repository
ranking and data-quality reports.  Every step is a DataFrame -> DataFrame
function, so Catalyst plans each table as one query.

Subpackages:

- ``functions``: column expressions (dates, flags, text cuts, file order).
- ``sources``: table, CSV and landing-file readers and writers; table store.
- ``operators``: flattening, routing, loading, cleaning, marts, scoring,
  history and quality checks.
- ``plans``: jobs that read the landing tables and compose the operators.
- ``streaming``: Structured Streaming versions of ingest and merge.
"""

__version__ = "0.1.0"
