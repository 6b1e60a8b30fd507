"""Plain SQL statements of what the queries return, kept beside the code that computes them.

Each ``<name>.sql`` file in a ``sql`` folder of the package states one query's result in standard
SQL over tables registered under their stored names. They are independent restatements used to
check the Spark plans; nothing in the library runs them.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def statements() -> dict[str, str]:
    """Every SQL statement of the package, by query name."""
    out = {}
    for p in sorted(_ROOT.glob("*/sql/*.sql")):
        out[p.stem] = p.read_text()
    return out
