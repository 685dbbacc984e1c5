"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

HASH_MODULUS = (1 << 61) - 1
HASH_BASE = 1_000_003


class Tile(NamedTuple):
    """A run of `length` matching tokens, with its start index in the pattern and in the text."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence that marks matched tokens so each belongs to at most one tile."""

    def __init__(self, values: Sequence[int]):
        self.values = values
        self.marked = [False] * len(values)

    def free(self, index: int) -> bool:
        return 0 <= index < len(self.values) and not self.marked[index]

    def mark(self, start: int, length: int) -> None:
        self.marked[start : start + length] = [True] * length

    def windows(self, width: int) -> Iterator[tuple[int, int]]:
        """Yield the start index and rolling hash of each window with no marked tokens."""
        base_power = pow(HASH_BASE, width, HASH_MODULUS)
        rolling_hash = 0
        run_length = 0
        for index, value in enumerate(self.values):
            if self.marked[index]:
                rolling_hash = run_length = 0
                continue
            run_length += 1
            outgoing_term = (
                self.values[index - width] * base_power if run_length > width else 0
            )
            rolling_hash = (
                rolling_hash * HASH_BASE + value - outgoing_term
            ) % HASH_MODULUS
            if run_length >= width:
                yield index - width + 1, rolling_hash


def find_greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens, down to length `min_match`.

    Ties are broken by earliest position in the pattern, then in the text.
    """
    left = _TokenSequence(pattern)
    right = _TokenSequence(text)
    tiles = []
    width = min(len(pattern), len(text))
    while width >= min_match and not all(left.marked):
        queue = [
            (-match.length, match)
            for match in _find_maximal_matches(left, right, width)
        ]
        heapq.heapify(queue)
        while queue:
            _, match = heapq.heappop(queue)
            for submatch in _split_unmarked_runs(left, right, match):
                if submatch == match:
                    left.mark(match.pattern_start, match.length)
                    right.mark(match.text_start, match.length)
                    tiles.append(match)
                elif submatch.length >= width:
                    heapq.heappush(queue, (-submatch.length, submatch))
        width = max(width // 2, min_match) if width > min_match else 0
    return sorted(tiles)


def _find_maximal_matches(
    left: _TokenSequence, right: _TokenSequence, width: int
) -> Iterator[Tile]:
    def tokens_match(i: int, j: int) -> bool:
        return left.free(i) and right.free(j) and left.values[i] == right.values[j]

    starts_by_hash = defaultdict(list)
    for start, window_hash in left.windows(width):
        starts_by_hash[window_hash].append(start)
    for text_start, window_hash in right.windows(width):
        for start in starts_by_hash.get(window_hash, ()):
            if tokens_match(start - 1, text_start - 1):
                continue
            length = 0
            while tokens_match(start + length, text_start + length):
                length += 1
            if length >= width:
                yield Tile(start, text_start, length)


def _split_unmarked_runs(
    left: _TokenSequence, right: _TokenSequence, match: Tile
) -> list[Tile]:
    start, text_start, length = match
    runs = groupby(
        range(length), lambda i: left.free(start + i) and right.free(text_start + i)
    )
    unmarked_runs = (list(run) for is_unmarked, run in runs if is_unmarked)
    return [
        Tile(start + run[0], text_start + run[0], len(run)) for run in unmarked_runs
    ]
