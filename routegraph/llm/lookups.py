"""Bounded-size data structures that let a task resolve most lookups locally, for a table of any size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, count, expr

# Bit offsets in a key that select the three bits it sets in its Bloom filter cell.
_PROBE_SHIFTS = (40, 46, 52)
_KEYS_PER_CELL = 3
MAX_FILTER_CELLS = 1 << 22


def find_count_cutoff(df: DataFrame, count_col: str, max_rows: int) -> int:
    """Return the smallest cutoff that at most ``max_rows`` rows exceed in ``count_col``.

    Only a histogram is collected to the driver; n occurrences give at most sqrt(2n) distinct counts.
    """
    n_rows = 0
    for value, rows_with_value in sorted(
        df.groupBy(count_col).agg(count("*")).collect(), reverse=True
    ):
        n_rows += rows_with_value
        if n_rows > max_rows:
            return value
    return 0


class LookupTable:
    """A small in-memory table for use in tasks, with a unique 64-bit key column followed by numeric columns."""

    def __init__(self, table: pa.Table) -> None:
        self._index = pd.Index(table[0].to_numpy())
        # Row -1 is the sentinel for missing keys.
        self._columns = {
            name: np.pad(table[name].to_numpy(), (0, 1))
            for name in table.column_names[1:]
        }

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if it is missing."""
        return self._index.get_indexer(keys.view(np.int64))

    def __getitem__(self, name: str) -> np.ndarray:
        """Return a column, with 0 in the sentinel row -1."""
        return self._columns[name]


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of at most 32 MB over well-mixed 64-bit keys, with no false negatives."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key_col: str) -> BloomFilter:
        n_cells = min(
            1 << (df.count() // _KEYS_PER_CELL).bit_length(), MAX_FILTER_CELLS
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(`{key_col}`, {shift}) & 63))"
            for shift in _PROBE_SHIFTS
        )
        cell_masks = (
            df.groupBy(col(key_col).bitwiseAND(n_cells - 1))
            .agg(bit_or(expr(mask_expr)))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely not in the table."""
        keys = keys.view(np.int64)
        cells = self.cells[keys & (len(self.cells) - 1)]
        all_bits_set = 1
        for shift in _PROBE_SHIFTS:
            all_bits_set = all_bits_set & (cells >> ((keys >> shift) & 63))
        return all_bits_set.astype(bool)
