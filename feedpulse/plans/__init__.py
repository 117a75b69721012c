"""End-to-end jobs: read the tables of a data folder and run the operators.

Every job takes ``(spark, data_dir, ...)`` with keyword parameters whose
defaults are the scheduled report's, and returns a DataFrame.  Jobs for one
report date filter the scans with literal half-open time ranges, which the
parquet reader applies to row groups; jobs over many dates drive the same
operators with a small table of dates.
"""

import importlib

_SQL_MODULES = ("hourly", "comparison", "cohorts", "daily", "audits", "loading", "sql_jobs", "audience", "alerts", "conversion")


def result_sql() -> dict[str, str]:
    """DuckDB SQL stating the result of each job that SQL can state.

    Keys are job names; the SQL reads views named feed_actions,
    message_actions and report_runs and uses the jobs' default parameters.
    """
    out: dict[str, str] = {}
    for name in _SQL_MODULES:
        module = importlib.import_module(f"feedpulse.plans.{name}")
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                out[attr[: -len("_SQL")].lower()] = value
    return out
