"""Deep-shallow sorting of many groups of strings at once."""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 3


class BlindTrie:
    """Orders strings that share a long prefix.

    Inner nodes know only at which byte their branches part.  A string walks
    down by those bytes alone to some leaf, is compared with that one string,
    and is hung in where the two part."""

    def __init__(self, strings: list[bytes]):
        self.strings, self.top = strings, None
        self.numbers = [int.from_bytes(s, "big") for s in strings]
        for i in range(len(strings)):
            self.insert(i)

    def common(self, i: int, j: int) -> int:
        return len(self.strings[i]) - (((self.numbers[i] ^ self.numbers[j]).bit_length() + 7) >> 3)

    def insert(self, i: int) -> None:
        s = self.strings[i]
        if self.top is None:
            self.top = [i]
            return
        node = self.top
        while isinstance(node, tuple):
            depth, branches = node
            node = branches.get(s[depth]) or next(iter(branches.values()))
        part = self.common(i, node[0])
        if part == len(s):
            node.append(i)
            return
        node, above = self.top, None
        while isinstance(node, tuple) and node[0] < part:
            above, node = node, node[1][s[node[0]]]
        if isinstance(node, tuple) and node[0] == part:
            node[1][s[part]] = [i]
            return
        # any leaf below tells which byte the old branch has where the new one parts
        leaf = node
        while isinstance(leaf, tuple):
            leaf = next(iter(leaf[1].values()))
        fork = (part, {self.strings[leaf[0]][part]: node, s[part]: [i]})
        if above is None:
            self.top = fork
        else:
            above[1][s[above[0]]] = fork

    def order(self) -> list[int]:
        out, stack = [], [self.top]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                out += node
        return out


def sort_strings(group: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``strings`` (rows of bytes of one width) within ``group``, and
    how many bytes each has in common with the one before it, -1 where a group
    begins.

    Multikey quicksort, eight bytes at a time, sorts only rows that are still
    tied, down to a shallow depth; blind tries order what is tied beyond it."""
    n, width = strings.shape
    keys = np.zeros((n, -(-width // 8) * 8), np.uint8)
    keys[:, :width] = strings
    keys = keys.view(">u8").astype(np.uint64)
    order = np.argsort(group, kind="stable")
    tied = np.concatenate([[False], group[order][1:] == group[order][:-1]])  # with the row before
    for word in range(SHALLOW_WORDS):
        open_rows = np.flatnonzero(tied | np.concatenate([tied[1:], [False]]))
        if not len(open_rows):
            break
        block = np.cumsum(~tied)[open_rows]
        rows = order[open_rows]
        rank = np.lexsort((keys[rows, word], block))
        order[open_rows] = rows[rank]
        key = keys[order[open_rows], word]
        tied[open_rows[1:]] &= key[1:] == key[:-1]
    start = np.flatnonzero(~tied)
    for a, b in zip(start, np.append(start[1:], n), strict=True):
        if b - a > 1:
            rows = order[a:b]
            order[a:b] = rows[BlindTrie([s.tobytes() for s in strings[rows]]).order()]
    common = np.full(n, -1)
    same = np.flatnonzero(group[order][1:] == group[order][:-1]) + 1
    for k in range(0, len(same), 20_000):
        rows = same[k:k + 20_000]
        differs = strings[order[rows]] != strings[order[rows - 1]]
        common[rows] = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    return order, common
