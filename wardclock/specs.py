"""Reference SQL for each job's expected output, which the tests run on DuckDB as an independent check.

The statements live in the ``sql`` folder next to each job and query the source tables by name. They favour
obvious correctness over performance. A ``-- uses: a, b`` directive declares a statement's dependencies on
other statements.
"""

import re
from functools import cache
from importlib.resources import files

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement in the library, keyed by name."""
    folders = (package / "sql" for package in files("wardclock").iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }


def load_spec_sql(name: str) -> str:
    """Return the statement ``name`` as a self-contained query, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{statements()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_DIRECTIVE.findall(statements()[name])
        for dep in line.split(", ")
    ]
    return [
        *(resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)),
        name,
    ]
