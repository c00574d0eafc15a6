"""A fixed vocabulary of byte strings as a trie, walked for many words at a time."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a rank file, one ``base64 rank`` line each."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class Trie:
    """``child[node, byte]`` is the next node or -1; ``token[node]`` the number of the token or -1."""

    def __init__(self, tokens: list[bytes]):
        if {token for token in tokens if len(token) == 1} != {bytes([b]) for b in range(256)}:
            raise ValueError("the vocabulary must hold every single byte")
        edges: dict[tuple[int, int], int] = {}
        ends, depths = {}, [0]
        for number, token in enumerate(tokens):
            node = 0
            for depth, byte in enumerate(token):
                following = edges.setdefault((node, byte), len(depths))
                if following == len(depths):
                    depths.append(depth + 1)
                node = following
            ends[node] = number
        self.depth = np.array(depths)
        self.edges = np.array([(node, byte, to) for (node, byte), to in edges.items()])
        self.child = np.full((len(depths), 256), -1, np.int32)
        self.child[self.edges[:, 0], self.edges[:, 1]] = self.edges[:, 2]
        self.token = np.full(len(depths), -1, np.int32)
        self.token[list(ends)] = list(ends.values())


@lru_cache(maxsize=1)
def load_trie(path: str) -> Trie:
    return Trie(read_vocabulary(path))


def word_columns(words: list[bytes]) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Order of ``words`` from long to short, and their first bytes, second bytes, and so on.

    Each array is shorter than the one before it, since only longer words have bytes left.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    data = np.frombuffer(b"".join(words), np.uint8)
    longest = -lengths[order]

    def columns() -> Iterator[np.ndarray]:
        for place in range(int(lengths.max(initial=0))):
            yield data[starts[:np.searchsorted(longest, -place)] + place]

    return order, columns()
