"""Merge-on-read tables whose upsert cost scales with the size of the change, not of the table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablemill.sources.store import Draft, Release, parts_to_keep


@dataclass(frozen=True)
class KeyedTable:
    """A `TableStore` table with one row per key.

    `merge` reduces rows to one per key and preserves their columns. It must be commutative and
    associative, like `max_by`, `min` and `sum`, so that a change can be stored as a separate part
    and merged when the table is read or next rewritten.
    Read the table through this class, or `compact` it before reading its files directly.
    Each file is sorted by `order`, so that filters on those key columns can skip most of its data.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...] = ()

    def read(self, release: Release) -> DataFrame:
        df = release.read(self.name)
        return self.merge(df) if len(release.parts(self.name)) > 1 else df

    def upsert(self, draft: Draft, df: DataFrame) -> None:
        """Merge `df` into the table, rewriting only its recent, smaller parts."""
        parts = draft.parts(self.name)
        num_retained = parts_to_keep([part.size for part in parts])
        if num_retained < len(parts):
            df = draft.read(self.name, from_part=num_retained).unionByName(df)
        draft.replace(
            self.name, self._sorted(self.merge(df)), keep=parts[:num_retained]
        )

    def compact(self, draft: Draft) -> None:
        """Rewrite the table as a single part with one physical row per key."""
        if len(draft.parts(self.name)) > 1:
            draft.replace(self.name, self._sorted(self.read(draft)))

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.order) if self.order else df
