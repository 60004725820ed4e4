"""Reference SQL stating what a job returns, for checking it with DuckDB.

Each ``sql/<job>.sql`` file is one query over the raw extracts registered
as views under their own names (``raw_orders``, ``raw_order_items`` ...).
The silver tables and a few shared building blocks they refer to are
defined once in ``sql/_silver.sql`` and put in front of every query as
common table expressions.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "souk.operators.sql"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(name).read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(job: str | None = None) -> dict[str, str] | str:
    """The complete DuckDB SQL of one job, or of every job that has one."""
    shared = _strip_comments(_read("_silver.sql")).strip()
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files(_PACKAGE).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )

    def build(name: str) -> str:
        body = _strip_comments(_read(f"{name}.sql")).strip()
        return f"WITH {shared}\nSELECT * FROM (\n{body}\n) AS result"

    if job is not None:
        return build(job)
    return {name: build(name) for name in names}
