"""What the queries return, stated a second time in DuckDB SQL so that tests can compare the two.

The statements favour plainness over speed: geohashes by repeated halving, neighbours by comparing all pairs.
They read the input tables by name, and may likewise name any other ``.sql`` file as if it were a view.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}
_TABLE_NAME_RE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def build_sql(name: str) -> str:
    """One self-contained statement, with the files that it builds on as common table expressions."""
    views: dict[str, str] = {}

    def include(view: str) -> None:
        if view in _SQL_FILES and view not in views:
            text = _SQL_FILES[view].read_text(encoding="utf-8").strip()
            for used in _TABLE_NAME_RE.findall(text):
                include(used)
            views[view] = text

    include(name)
    return (
        "WITH "
        + ",\n".join(f"{view} AS (\n{text}\n)" for view, text in views.items())
        + f"\nSELECT * FROM {name}"
    )
