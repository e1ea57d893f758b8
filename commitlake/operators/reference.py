"""Reference SQL for the operators, in DuckDB's dialect.

Each ``<name>.sql`` file beside the module that implements the query states, as plain SQL over the input
tables, what one query returns. The tests run these through DuckDB and compare them with the
Spark operators. A file may include another with a ``{{name}}`` marker (used for the shared
raw-commit transform and the white-space set).
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent.parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _find(name: str) -> Path:
    matches = sorted(_ROOT.glob(f"*/{name}.sql"))
    if not matches:
        raise FileNotFoundError(f"no reference SQL named {name}")
    return matches[0]


def reference_sql(name: str) -> str:
    """The full SQL text of ``<name>.sql`` with its includes expanded."""
    text = _find(name).read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)).strip().rstrip(";"), text).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in _ROOT.glob("*/*.sql") if not p.stem.startswith("_"))
