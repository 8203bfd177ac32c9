"""BPE tokenization by left-to-right backtracking search, without merging over the whole text.

BPE always merges the adjacent pair whose concatenation scores highest, leftmost first on ties. A
sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that it re-encodes to itself in isolation. Only one such sequence can therefore end at any
position. The search takes the longest piece compatible with the previous one. If there is none, it
marks the position as a dead end and backtracks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 18


class PieceSearch:
    """Backtracking BPE tokenizer for a vocabulary that maps each piece to its score."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        # The longest match ending at a position in reversed text starts there in the original.
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            self._automaton.add_word(piece[::-1], piece)
        self._automaton.make_automaton()
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._merge_again)

    def split(self, text: str) -> list[str]:
        """Split ``text`` into pieces. An out-of-vocabulary character becomes its own piece."""
        last_pos = len(text) - 1
        # The longest match at a position is reported first, so reverse to let it overwrite the rest.
        longest_matches = dict(reversed(list(self._automaton.iter(text[::-1]))))
        dead_end_bits = bytearray(len(text) // 8 + 1)
        pieces, pos = [""], 0
        piece = longest_matches.get(last_pos, text[:1])
        while pos <= last_pos:
            end = pos + len(piece)
            if not dead_end_bits[end >> 3] >> (end & 7) & 1 and self._stay_apart(
                pieces[-1], piece
            ):
                pieces.append(piece)
                pos = end
                piece = longest_matches.get(last_pos - end) or text[end : end + 1]
                continue
            while len(piece) == 1:
                dead_end_bits[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)
            piece = self._next_shorter(piece)
        return pieces[1:]

    def _next_shorter(self, piece: str) -> str:
        piece = piece[:-1]
        while len(piece) > 1 and piece not in self._scores:
            piece = piece[:-1]
        return piece

    def _merge_again(self, left: str, right: str) -> bool:
        """Return whether ``left + right`` re-encodes to the same pieces. ``left`` may be empty."""
        get_score, no_merge = self._scores.get, -math.inf
        parts = list(left + right)
        boundary = len(left) - 1
        pair_scores = [
            get_score(first + second, no_merge)
            for first, second in zip(parts, parts[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > no_merge:
            i = pair_scores.index(best_score)
            if i == boundary:
                return False
            boundary -= i < boundary
            parts[i] += parts.pop(i + 1)
            del pair_scores[i]
            if i > 0:
                pair_scores[i - 1] = get_score(parts[i - 1] + parts[i], no_merge)
            if i < len(pair_scores):
                pair_scores[i] = get_score(parts[i] + parts[i + 1], no_merge)
        return len(parts) == bool(left) + 1
