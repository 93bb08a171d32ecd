"""Loader for the reference SQL definitions stored alongside the Spark code.

Each `.sql` file defines one result in DuckDB SQL, written for clarity rather than performance.
The tests validate the Spark jobs against them. A file declares its dependencies on other
definitions in a comment line starting with `-- uses:`.
"""

import re
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses:(.*)$", re.MULTILINE)


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Map each definition name to a self-contained SQL statement over the input tables."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in sorted(directory.rglob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = re.findall(
            r"\w+", " ".join(USES_PATTERN.findall(sql_by_name[name]))
        )
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in [*resolve_dependencies(dep), dep]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in [*resolve_dependencies(name), name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
