"""Helpers for data-derived column names, which may contain dots, spaces or backticks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(col: ColumnOrName) -> Column:
    """Resolve a literal name to a top-level column. A Column is returned unchanged."""
    return F.col(quote(col)) if isinstance(col, str) else col


def columns(cols: Iterable[ColumnOrName]) -> list[Column]:
    """Apply :func:`column` to each name or Column."""
    return [column(col) for col in cols]


def as_name_list(names: str | Iterable[str]) -> list[str]:
    """Normalize a single name or an iterable of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Add numeric suffixes to duplicate names, ignoring case as Spark does: ``a, A`` becomes ``a, A_2``."""
    seen = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
