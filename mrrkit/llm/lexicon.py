"""A minimal acyclic transducer from words to numbers, kept in a memory-mapped file.

Words that end alike share their last states, so a large lexicon stays small.
Each arc carries the number of words that sort before those it leads to; the
sum along a word's path is the word's place in the sorted lexicon, under which
its token ids are stored.  Lookups walk all words of a batch side by side.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np


def _compile(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Arcs (state * 256 + byte, sorted; target; words skipped) and final flags; ``words`` are sorted and distinct."""
    register: dict[tuple, int] = {}
    states: list[tuple[tuple[tuple[int, int], ...], bool, int]] = []  # arcs, final, words below

    def settle(arcs: list[tuple[int, int]], final: bool) -> int:
        key = (tuple(arcs), final)
        found = register.get(key)
        if found is None:
            found = register[key] = len(states)
            states.append((*key, final + sum(states[t][2] for _, t in arcs)))
        return found

    path: list[list] = [[[], False, -1]]  # of the last word: settled arcs, final, byte that leads here
    last = b""
    for word in words:
        common = 0
        while common < min(len(word), len(last)) and word[common] == last[common]:
            common += 1
        while len(path) - 1 > common:
            arcs, final, byte = path.pop()
            path[-1][0].append((byte, settle(arcs, final)))
        path.extend([[], False, b] for b in word[common:])
        path[-1][1] = True
        last = word
    while len(path) > 1:
        arcs, final, byte = path.pop()
        path[-1][0].append((byte, settle(arcs, final)))
    root = len(states)
    states.append((tuple(path[0][0]), path[0][1], 0))
    number = lambda s: 0 if s == root else s + 1  # the walk starts in state 0
    key, target, skipped = [], [], []
    final = np.zeros(len(states) + 1, np.uint8)
    for s in [root, *range(root)]:
        arcs, ends, _ = states[s]
        final[number(s)] = ends
        before = int(ends)
        for byte, t in arcs:
            key.append(number(s) * 256 + byte)
            target.append(number(t))
            skipped.append(before)
            before += states[t][2]
    return np.array(key, np.int64), np.array(target, np.int64), np.array(skipped, np.int64), final


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The file image of a lexicon from words to lists of token ids."""
    words = sorted(entries)
    key, target, skipped, final = _compile(words)
    ends = np.cumsum([0, *(len(entries[w]) for w in words)])
    ids = np.array([i for w in words for i in entries[w]], np.int64)
    parts = [key, target, skipped, ends, ids, final]
    return np.array([len(p) for p in parts], np.int64).tobytes() + b"".join(p.tobytes() for p in parts)


class Lexicon:
    """A compiled lexicon, mapped into memory from an unnamed temporary file of this worker."""

    def __init__(self, image: bytes):
        with tempfile.TemporaryFile() as f:
            f.write(image)
            f.flush()
            self._map = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        sizes, at, parts = np.frombuffer(self._map, np.int64, 6), 48, []
        for n, kind in zip(sizes, [np.int64] * 5 + [np.uint8], strict=True):
            parts.append(np.frombuffer(self._map, kind, int(n), at))
            at += int(n) * np.dtype(kind).itemsize
        self.key, self.target, self.skipped, self.ends, self.ids, self.final = parts

    def find(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The place of each word ``data[start : start + length]`` in the lexicon, or -1."""
        place = np.full(len(starts), -1, np.int64)
        if not len(self.key):
            return place
        live = np.flatnonzero(lengths > 0)
        state, rank, at = np.zeros(len(live), np.int64), np.zeros(len(live), np.int64), 0
        while len(live):
            want = state * 256 + data[starts[live] + at]
            arc = np.minimum(np.searchsorted(self.key, want), len(self.key) - 1)
            hit = self.key[arc] == want
            live, arc, rank = live[hit], arc[hit], rank[hit]
            state, rank, at = self.target[arc], rank + self.skipped[arc], at + 1
            done = lengths[live] == at
            ended = done & (self.final[state] > 0)
            place[live[ended]] = rank[ended]
            live, state, rank = live[~done], state[~done], rank[~done]
        return place
