"""Per-text statistics for detecting short, symbol-heavy and repetitive texts."""

import numpy as np

from tallyhouse.llm.arrays import find_hashes, merge_windows, mix_hash, segment_sums
from tallyhouse.llm.words import Words

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))


def _count_bytes_per_text(words: Words, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_offsets))


def _count_word_chars(words: Words) -> np.ndarray:
    """Count the code points in each text's words, as bytes minus UTF-8 continuation bytes."""
    continuation_bytes = _count_bytes_per_text(words, words.data & 0xC0 == 0x80)
    return segment_sums(words.ends - words.starts, words.offsets) - continuation_bytes


def _count_duplicate_lines(words: Words) -> np.ndarray:
    """Count the lines that contain a word and duplicate an earlier line of the same text."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends + 1)
    word_offsets = np.searchsorted(words.starts, starts)
    line_ids = np.flatnonzero(np.diff(word_offsets))
    text_ids = np.searchsorted(words.text_offsets, ends[line_ids], "right") - 1
    # Duplicate lines have the same words, so prefiltering on word hashes avoids rehashing most lines.
    fingerprints = segment_sums(words.hashes, word_offsets)[line_ids] + mix_hash(
        text_ids
    )
    _, inverse, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    is_candidate = counts[inverse] > 1
    line_ids = line_ids[is_candidate]
    text_ids = text_ids[is_candidate]
    hashes = words.hash_bytes(starts[line_ids], ends[line_ids]) + mix_hash(
        mix_hash(text_ids)
    )
    first_indices = np.unique(hashes, return_index=True)[1]
    return np.bincount(np.delete(text_ids, first_indices), None, len(words.counts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by windows that repeat within a text, including first occurrences."""
    window_starts, hashes = words.windows(REPEAT_WINDOW)
    hashes += np.repeat(
        mix_hash(np.arange(len(words.counts))), words.window_counts(REPEAT_WINDOW)
    )
    sorted_hashes = np.sort(hashes).view(np.int64)
    is_repeated = (
        find_hashes(
            hashes.view(np.int64),
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]],
        )
        >= 0
    )
    starts, ends = merge_windows(window_starts[is_repeated], REPEAT_WINDOW)
    return segment_sums(ends - starts, np.searchsorted(starts, words.offsets))


def text_statistics(words: Words) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text."""
    is_symbol = np.frombuffer(words.data.tobytes().translate(_IS_SYMBOL), bool)
    return {
        "n_words": words.counts,
        "word_chars": _count_word_chars(words),
        "n_symbols": _count_bytes_per_text(words, is_symbol),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }
