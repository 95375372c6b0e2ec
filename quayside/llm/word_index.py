"""A bidirectional FM-index over word ids, to list all short phrases of a text with their counts.

Suffixes are sorted by their first few words only: that is enough for phrases of that length.
"""

from __future__ import annotations

import numpy as np

from quayside.llm.arrays import ragged


class _Order:
    """The words before the sorted suffixes of a text (its Burrows-Wheeler transform), and where each suffix lies once its word before is added."""

    def __init__(self, words: np.ndarray, depth: int):
        bits = int(words.max(initial=0)).bit_length()
        ahead = [np.append(words[n:], np.zeros(n, words.dtype)) for n in range(depth)]
        if bits * depth < 64:
            key = ahead[0].astype(np.int64)
            for following in ahead[1:]:
                key = key << bits | following
            self.suffixes = np.argsort(key, kind="stable").astype(np.int32)
        else:
            self.suffixes = np.lexsort(ahead[::-1]).astype(np.int32)
        self.before = words[self.suffixes - 1]
        self.longer = np.empty(len(words), np.int32)
        self.longer[np.argsort(self.before, kind="stable")] = np.arange(len(words), dtype=np.int32)

    def extend(self, low: np.ndarray, mirrored: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every phrase with one more word (or break) in front: which phrase, the word, and its ``low``, ``mirrored`` and ``size``.

        A phrase fills ``size`` suffixes from ``low`` on, and as many from ``mirrored`` on in the index of the reversed text.
        """
        places, owner = ragged(low, size), np.repeat(np.arange(len(size)), size)
        words = self.before[places]
        by_word = np.argsort(owner * (int(words.max(initial=0)) + 1) + words, kind="stable")
        places, words = places[by_word], words[by_word]
        first = np.flatnonzero(np.append(True, (np.diff(words) != 0) | (np.diff(owner) != 0))[: len(words)])
        owner = owner[first]
        smaller = first - (np.cumsum(size) - size)[owner]
        return owner, words[first], self.longer[places[first]], mirrored[owner] + smaller, np.diff(np.append(first, len(words)))


def phrase_counts(words: np.ndarray, counted: int, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``depth``: all phrases (rows of word ids) and how often they begin in the first ``counted`` places.

    Zeros in ``words`` are breaks that no phrase spans; only at the greatest length
    may a phrase end in one, so that the counts of a phrase's extensions add up to
    its own. A phrase grows at its left and at its right end in turn, while its
    places in the index of the text and of the reversed text stay in step.
    """
    words = np.append(words, 0).astype(np.int32)
    forward, backward = _Order(words, depth), _Order(words[::-1], depth)
    begun = np.append(0, np.cumsum(forward.suffixes < counted))
    size = np.bincount(words)
    low, used = np.cumsum(size) - size, np.flatnonzero(size[1:]) + 1
    phrases, low, mirrored, size, levels = used[:, None], low[used], low[used], size[used], []
    for length in range(1, depth + 1):
        if length > 1 and (depth - length) % 2:
            owner, word, low, mirrored, size = forward.extend(low, mirrored, size)
            phrases = np.column_stack([word, phrases[owner]])
        elif length > 1:
            owner, word, mirrored, low, size = backward.extend(mirrored, low, size)
            phrases = np.column_stack([phrases[owner], word])
        if length < depth:
            real = (phrases[:, 0] > 0) & (phrases[:, -1] > 0)
            phrases, low, mirrored, size = phrases[real], low[real], mirrored[real], size[real]
        counts = begun[low + size] - begun[low]
        levels.append((phrases[counts > 0], counts[counts > 0]))
    return levels
