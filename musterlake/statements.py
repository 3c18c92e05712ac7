"""Reference DuckDB SQL that defines each job's expected output.

Each statement is stored in the ``sql`` folder of its job's package, and the tests compare their results. The
statements are written for clarity, using the joins and unbounded windows that the jobs themselves avoid.

``{{name}}`` includes another statement as a subquery. Some statements read from a ``$rows`` placeholder, which
``{{name(table)}}`` replaces with ``table``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)(?:\((\w+)\))?\}\}")


def statement(name: str, source_table: str | None = None) -> str:
    """Load the SQL statement ``name`` with all includes expanded."""
    files = list(_PACKAGE.glob(f"*/sql/{name}.sql"))
    if len(files) != 1:
        raise LookupError(f"expected one statement named {name}, found {len(files)}")
    sql = files[0].read_text(encoding="utf-8")
    if source_table:
        sql = sql.replace("$rows", source_table)
    return _INCLUDE.sub(lambda match: f"(\n{statement(*match.groups())})", sql)
