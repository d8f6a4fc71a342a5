"""Reference SQL for jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the operator modules is DuckDB SQL over the
landed tables registered as views under their own names. Tests run it and
compare its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).parent / "operators", Path(__file__).parent / "plans"]


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file shipped with the package."""
    found: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            found[path.stem] = path.read_text()
    return found
