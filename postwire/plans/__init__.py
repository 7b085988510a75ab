"""End-to-end jobs over a folder of landed tables, one per function.

``batch`` holds backfills and reports, ``streams`` the long-running jobs.
Some jobs have a reference SQL statement (DuckDB dialect, tables as views
under their names) in a ``.sql`` file beside this module; tests compare the
job with it.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL statement stored as ``<name>.sql`` beside the jobs."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
