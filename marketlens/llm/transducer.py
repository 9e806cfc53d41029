"""A word list as a minimal acyclic transducer from bytes to token ids.

Words that end alike share their last states.  Each arc carries how many words
of the list come before those it leads to, so walking a word also gives its
number, and the number its token ids.  The automaton is one array of 32-bit
integers in a file, which processes map into memory and share.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _minimal_states(words: Sequence[bytes]) -> tuple[list[tuple[bool, tuple[tuple[int, int], ...]]], int]:
    """States of the minimal automaton of sorted distinct words, and its start.

    A state is whether a word ends there and its arcs (byte, state).  A state
    is settled once no later word can pass it; equal settled states are one.
    """
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    settled: dict[tuple, int] = {}
    path: list[list] = [[False, []]]  # of the word before: for each prefix, whether it is a word, and its arcs
    before = b""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            ends, arcs = path.pop()
            state = (ends, tuple(arcs))
            if state not in settled:
                settled[state] = len(states)
                states.append(state)
            path[-1][1].append((before[len(path) - 1], settled[state]))

    for word in words:
        shared = 0
        while shared < min(len(word), len(before)) and word[shared] == before[shared]:
            shared += 1
        settle(shared)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        before = word
    settle(0)
    states.append((path[0][0], tuple(path[0][1])))
    return states, len(states) - 1


def compile_words(outputs: dict[bytes, Sequence[int]]) -> np.ndarray:
    """The automaton of all words in ``outputs`` with their token ids.

    Layout: five lengths or numbers (arcs, states, words, ids, start state),
    then arc keys (state * 256 + byte, ascending), arc targets, words before
    each arc, whether a word ends at each state, first id of each word and one
    end, and all ids.
    """
    words = sorted(outputs)
    states, start = _minimal_states(words)
    below = np.zeros(len(states), np.int64)
    keys, targets, skipped = [], [], []
    for number, (ends, arcs) in enumerate(states):  # a state's arcs lead to states settled earlier
        count = int(ends)
        for byte, target in arcs:
            keys.append(number * 256 + byte)
            targets.append(target)
            skipped.append(count)
            count += int(below[target])
        below[number] = count
    if len(states) >= 1 << 23:
        raise ValueError("too many states for 32-bit arc keys")
    firsts = np.cumsum([0, *(len(outputs[w]) for w in words)])
    ids = [i for w in words for i in outputs[w]]
    return np.concatenate(
        [[len(keys), len(states), len(words), len(ids), start], keys, targets, skipped, [ends for ends, _ in states], firsts, ids]
    ).astype(np.int32)


class Transducer:
    """Look up words in a compiled automaton, many at a time."""

    def __init__(self, table: np.ndarray):
        arcs, states, words, ids, self.start = (int(x) for x in table[:5])
        ends = np.cumsum([5, arcs, arcs, arcs, states, words + 1, ids])
        self.keys, self.targets, self.skipped, self.final, self.firsts, self.ids = (
            table[a:b] for a, b in zip(ends[:-1], ends[1:])
        )

    @classmethod
    def open(cls, path: str) -> Transducer:
        return cls(np.asarray(np.memmap(path, np.int32, "r")))

    def numbers(self, words: Sequence[bytes]) -> np.ndarray:
        """Each word's number in the list, or -1 if it isn't in it."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        firsts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), np.uint8)
        state, number = np.full(len(words), self.start, np.int64), np.zeros(len(words), np.int64)
        walking = np.arange(len(words)) if len(self.keys) else np.empty(0, np.int64)
        found = np.zeros(len(words), bool)
        depth = 0
        while len(walking):
            done = lengths[walking] == depth
            found[walking[done]] = self.final[state[walking[done]]] != 0
            walking = walking[~done]
            key = state[walking] * 256 + text[firsts[walking] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            walking, arc = walking[known], arc[known]
            number[walking] += self.skipped[arc]
            state[walking] = self.targets[arc]
            depth += 1
        return np.where(found, number, -1)

    def output(self, number: int) -> list[int]:
        return self.ids[self.firsts[number] : self.firsts[number + 1]].tolist()

    def outputs(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of many words in one row, and each word's number of ids."""
        firsts = self.firsts[numbers].astype(np.int64)
        counts = self.firsts[numbers + 1] - firsts
        return self.ids[np.repeat(firsts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())], counts
