"""Double-array tries of number sequences, which numpy walks for many places of a text at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A number is spelled in this many digits of so many bits, so that no node has more than 64 children.
DIGITS, BITS = 4, 6
WIDTH = 1 << BITS
#: Nodes with more children than this get a stretch of the array of their own.
FEW = 4


@dataclass
class Trie:
    """From state s, digit d leads to state base[s] + d, if owner says that this place belongs to s.  0 means no match."""

    base: np.ndarray
    owner: np.ndarray
    root: int

    def advance(self, states: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The states after one more number each."""
        for digit in range(DIGITS - 1, -1, -1):
            after = self.base[states] + (numbers >> (digit * BITS) & (WIDTH - 1))
            states = np.where((states > 0) & (self.owner[after] == states), after, 0)
        return states


def build_trie(sequences: np.ndarray) -> Trie:
    """The trie of the rows of a matrix of numbers from 0 to 2**24 - 1."""
    digits = (sequences[:, :, None] >> (np.arange(DIGITS - 1, -1, -1) * BITS) & (WIDTH - 1)).reshape(len(sequences), sequences.shape[1] * DIGITS)
    digits = digits[np.lexsort(digits.T[::-1])]
    # nodes are numbered level by level; node 0 is the root
    parents, symbols, node, n_nodes = [], [], np.zeros(len(digits), np.int64), 1
    for level in digits.T:
        new = np.append(True, (np.diff(node) != 0) | (np.diff(level) != 0))[: len(level)]
        parents.append(node[new])
        symbols.append(level[new])
        node = n_nodes + np.cumsum(new) - 1
        n_nodes += int(new.sum())
    parents, symbols = np.concatenate(parents), np.concatenate(symbols).astype(np.int64)
    base, size = _lay_out(parents, symbols, n_nodes)
    slots = np.append(1, base[parents] + symbols)  # the root's place is 1, as 0 means no match
    trie = Trie(np.zeros(size, np.int32), np.zeros(size, np.int32), 1)
    trie.base[slots] = base
    trie.owner[slots[1:]] = slots[parents]
    return trie


def _lay_out(parents: np.ndarray, symbols: np.ndarray, n_nodes: int) -> tuple[np.ndarray, int]:
    """For every node, where its children's stretch begins, such that no two children share a place."""
    children = np.bincount(parents, minlength=n_nodes)
    first = np.append(0, np.cumsum(children))[:-1]
    base = np.zeros(n_nodes, np.int64)
    many = np.flatnonzero(children > FEW)
    base[many] = WIDTH * np.arange(1, len(many) + 1)
    size = WIDTH * (len(many) + 2) + 3 * len(parents)
    taken = np.zeros(size + WIDTH, bool)
    taken[:2] = True
    crowded = children[parents] > FEW
    taken[base[parents[crowded]] + symbols[crowded]] = True
    left, random = np.flatnonzero((children > 0) & (children <= FEW)), np.random.default_rng(0)
    while len(left):
        tried = random.integers(2, size, len(left))
        edge = first[left][:, None] + np.arange(FEW)
        real = np.arange(FEW) < children[left][:, None]
        places = np.where(real, tried[:, None] + symbols[np.minimum(edge, len(symbols) - 1)], -1)
        _, earliest, same = np.unique(places, return_index=True, return_inverse=True)
        own = earliest[same.reshape(places.shape)] // FEW == np.arange(len(left))[:, None]
        fits = (~real | (own & ~taken[places])).all(1)
        base[left[fits]] = tried[fits]
        taken[places[fits][real[fits]]] = True
        left = left[~fits]
    return base, size + WIDTH
