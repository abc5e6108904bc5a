"""Reference SQL definitions, stored alongside the queries in each package's ``sql`` folder.

Each definition specifies a query's expected result in unoptimized DuckDB SQL, and the tests validate the
Spark jobs against it. Files can reference each other in three ways:

* a ``-- uses: first, second`` line exposes those definitions as CTEs;
* ``${name}`` inlines that definition's full statement, so it can be run against different input;
* ``${name: argument}`` inlines the expression in that file, substituting the argument for ``$1``.
"""

import re
from pathlib import Path


class SqlDefinitions:
    """SQL definitions loaded from this package and any additional folders."""

    def __init__(self, *folders: Path) -> None:
        roots = (Path(__file__).parent, *folders)
        self._texts = {
            file.stem: file.read_text("utf-8")
            for root in roots
            for file in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained statement for ``name`` that reads only the input tables."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]})"
            for cte_name in dict.fromkeys(self._parts(name))
        )
        return re.sub(
            r"\$\{(\w+)(?:: ([^}]+))?\}",
            self._expand,
            f"WITH {ctes}\nSELECT * FROM {name}",
        )

    def _expand(self, placeholder: re.Match[str]) -> str:
        name, argument = placeholder.groups()
        return (
            f"({self._texts[name].replace('$1', argument)})"
            if argument
            else f"({self.statement(name)})"
        )

    def _parts(self, name: str) -> list[str]:
        dependencies = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses:(.*)", self._texts[name], re.MULTILINE)),
        )
        return [
            *(
                cte_name
                for dependency in dependencies
                for cte_name in self._parts(dependency)
            ),
            name,
        ]
