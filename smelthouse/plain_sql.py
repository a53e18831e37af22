"""Single-node reference SQL (DuckDB dialect) that defines each job's expected output.

Each statement lives in the ``sql`` folder next to its job and is not optimised for scale.
The tests run it against the same tables as the job and compare the results. A statement may
reference other statements by their file name.
"""

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_statement(name: str, *more_folders: Path) -> str:
    """Build the query for statement ``name``, with its transitive dependencies as CTEs."""
    sql_by_name = _read_sql_files(more_folders)
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        for dependency in _RELATION_PATTERN.findall(sql_by_name[relation]):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = sql_by_name[relation]

    add_cte(name)
    definitions = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def list_statement_names(*more_folders: Path) -> set[str]:
    """Return the names of all available statements."""
    return set(_read_sql_files(more_folders))


@cache
def _read_sql_files(more_folders: tuple[Path, ...]) -> dict[str, str]:
    folders = [*Path(__file__).parent.glob("*/sql"), *more_folders]
    files = (file for folder in folders for file in folder.glob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
