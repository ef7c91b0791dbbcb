"""Approximate substring matching using Myers' bit-parallel algorithm (1999)."""

from collections.abc import Hashable, Sequence


def _find_best_match_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and earliest end of the best match of ``pattern`` in ``text``.

    Bit i of the vertical delta ``v_pos`` or ``v_neg`` is set if row i + 1 of the current distance
    matrix column is one more or one less than row i; ``h_pos`` and ``h_neg`` are the horizontal
    deltas. Python's arbitrary-precision integers allow bit vectors of any length.
    """
    masks: dict[Hashable, int] = {}
    for i, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)

    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        if h_pos & high_bit:
            distance += 1
        elif h_neg & high_bit:
            distance -= 1
            best = min(best, (distance, end))
        h_pos <<= 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return best


def find_closest_substring(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the best match of a non-empty ``pattern`` in ``text``.

    Ties go to the earliest end, then the latest start. Return None if the distance exceeds
    ``max_edits``.
    """
    distance, end = _find_best_match_end(pattern, text)
    if distance > max_edits:
        return None
    window = text[max(0, end - len(pattern) - distance) : end]
    return distance, end - _find_best_match_end(pattern[::-1], window[::-1])[1], end
