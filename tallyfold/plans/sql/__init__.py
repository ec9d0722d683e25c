"""Reference implementations of the jobs in DuckDB SQL. The tests compare each job's output with its query.

The queries favour readability over performance, and share the CTEs in ``terms.sql``.
"""

from importlib.resources import files


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query``, producing a single statement over the input tables."""
    return f"{(files(__name__) / 'terms.sql').read_text()}SELECT * FROM (\n{query})"


def load_job_sql(job_name: str) -> str:
    return with_shared_ctes((files(__name__) / f"{job_name}.sql").read_text())


def list_sql_jobs() -> list[str]:
    names = (
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(name for name in names if name != "terms")
