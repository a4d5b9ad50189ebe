"""A forest over row numbers, for linking rows inside one task."""

from __future__ import annotations

import numpy as np


class Forest:
    def __init__(self, n: int):
        self.up = np.arange(n)

    def root(self, i: int) -> int:
        up = self.up
        while up[i] != i:
            up[i] = up[up[i]]
            i = up[i]
        return int(i)

    def link(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.up[max(a, b)] = min(a, b)

    def roots(self) -> np.ndarray:
        """Every row's root."""
        up = self.up
        while (up[up] != up).any():
            up = up[up]
        self.up = up
        return up

    def link_all(self, rows: np.ndarray, cols: np.ndarray) -> None:
        """Link many pairs, skipping those that are already connected."""
        while len(rows):
            up = self.roots()
            a, b = up[rows], up[cols]
            apart = a != b
            if not apart.any():
                return
            rows, cols, a, b = rows[apart], cols[apart], a[apart], b[apart]
            np.minimum.at(up, np.maximum(a, b), np.minimum(a, b))
