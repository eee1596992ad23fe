"""End-to-end jobs. Each job is a function of ``(spark, tables_dir)``.

Some jobs ship a DuckDB statement of their result (``<job>.sql`` beside the
code) that the test suite compares against.
"""

from __future__ import annotations

from importlib import resources


_PACKAGES = ("ledgerlens.plans", "ledgerlens.streaming")


def _find(name: str):
    for pkg in _PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f
    return None


def reference_sql(name: str) -> str:
    """The DuckDB statement of job ``name`` (tables as views of their names)."""
    found = _find(name)
    if found is None:
        raise KeyError(f"no reference statement for {name!r}")
    return found.read_text()


def has_reference_sql(name: str) -> bool:
    return _find(name) is not None
