"""Reference SQL kept beside the jobs it describes.

Some jobs have a second, independent statement of their result as a single
DuckDB-dialect query over the same tables (registered as views under their
table names). Tests run both and compare; the files are named for the job.
A statement that builds on another job's result names it as ``@job``.
"""

from __future__ import annotations

import re
from importlib import resources

_FOLDERS = ("plans", "sources")


def reference_sql(name: str) -> str | None:
    """The reference SQL text for job ``name``, or None when it has none."""
    for folder in _FOLDERS:
        ref = resources.files("playlake").joinpath(folder, f"{name}.sql")
        if ref.is_file():
            text = ref.read_text(encoding="utf-8")
            return re.sub(r"@(\w+)", lambda used: f"(\n{reference_sql(used[1])}\n)", text)
    return None


def reference_sql_names() -> list[str]:
    names = []
    for folder in _FOLDERS:
        for ref in resources.files("playlake").joinpath(folder).iterdir():
            if ref.name.endswith(".sql"):
                names.append(ref.name[: -len(".sql")])
    return sorted(names)
