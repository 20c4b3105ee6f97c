"""Reference SQL for the jobs' results, in DuckDB's dialect.

Each query expresses a job's result as directly as possible, with no regard for scale, and serves
as documentation and as a test of the job. It reads the input tables as views with the same names,
and may use ``{{name}}`` as a placeholder for the subquery in ``common/name.sql``.
"""

import re
from collections.abc import Callable
from importlib import resources


def get_job_sql(job: Callable) -> str | None:
    """Return the SQL equivalent of ``job`` with its default options, or ``None`` if it has none."""
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return (
        _expand_placeholders(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def _expand_placeholders(sql: str) -> str:
    def load_subquery(match: re.Match) -> str:
        sql_file = resources.files(__package__) / "common" / f"{match[1]}.sql"
        return f"(\n{_expand_placeholders(sql_file.read_text('utf-8'))})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, sql)
