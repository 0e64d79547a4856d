"""Smith-Waterman local sequence alignment (Smith and Waterman, 1981)."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def local_alignment(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return ``(score, start, end)`` for the best local alignment of ``pattern`` and ``text``.

    The aligned span is ``text[start:end]``. Only one row of the scoring matrix is held in memory.
    """
    score, pattern_end, end = _find_best_alignment_end(pattern, text)
    _, _, length = _find_best_alignment_end(
        pattern[:pattern_end][::-1], text[:end][::-1]
    )
    return score, end - length, end


def _find_best_alignment_end(
    pattern: np.ndarray, text: np.ndarray
) -> tuple[int, int, int]:
    """Return the score, row and column of the first maximum in the scoring matrix."""
    gap_penalties = GAP * np.arange(len(text) + 1)
    row = np.zeros_like(gap_penalties)
    best = (0, 0, 0)
    for row_idx, symbol in enumerate(pattern, start=1):
        diagonal = row[:-1] + np.where(text == symbol, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # With a linear gap penalty, horizontal moves reduce to a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        col_idx = int(row.argmax())
        if row[col_idx] > best[0]:
            best = int(row[col_idx]), row_idx, col_idx
    return best
