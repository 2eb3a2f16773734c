"""The jobs' SQL twins: plain DuckDB statements of the same results, to test the jobs against.

Each twin is a file `<name>.sql` beside its job. It reads the input tables as views, and the other
files that it names in a line `-- uses: first, second`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

SQL_FOLDERS = tuple(sorted(Path(__file__).parent.glob("plans/*/sql")))

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_files(folders: Iterable[Path] = SQL_FOLDERS) -> dict[str, Path]:
    """The SQL files by name."""
    return {
        path.stem: path for folder in folders for path in sorted(folder.glob("*.sql"))
    }


def statement(name: str, folders: Iterable[Path] = SQL_FOLDERS) -> str:
    """One self-contained statement, with the files that it uses as common table expressions."""
    files = list_sql_files(folders)
    texts: dict[str, str] = {}

    def include(part: str) -> None:
        if part not in texts:
            text = files[part].read_text(encoding="utf-8")
            for used in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(text))):
                include(used)
            texts[part] = text

    include(name)
    tables = ",\n".join(f"{part} AS (\n{text})" for part, text in texts.items())
    return f"WITH {tables}\nSELECT * FROM {name}"
