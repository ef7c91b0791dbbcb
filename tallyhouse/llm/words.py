"""Split a batch of texts into words, held as byte ranges and 64-bit hashes, not Python strings."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

# Lookup tables marking the bytes that belong to a word. Non-ASCII characters are never separators.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordCounts:
    """Per-text word counts, without the words themselves."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts


class Words(WordCounts):
    """The words of a batch of non-null texts, indexed consecutively across the batch.

    ``data`` holds the texts in UTF-8, each followed by a line feed, and ``text_offsets`` holds their
    start offsets. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words,
    starting at word index ``offsets[t]``.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, word_bytes: bytes = NON_SPACE
    ) -> None:
        lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        if isinstance(lines, pa.ChunkedArray):
            lines = lines.combine_chunks()
        self.text_offsets = lengths_to_offsets(pc.binary_length(lines).to_numpy())
        # Pad the buffer so that two aligned 8-byte blocks can be loaded at any position.
        content = b"".join(
            [(lines.buffers()[2] or b"")[: self.text_offsets[-1]], b" " * 16]
        )
        self.data = np.frombuffer(content, np.uint8)[:-8]
        self._octets = np.frombuffer(content, "<u8", len(content) // 8)

        if word_bytes == NON_SPACE:
            # Comparisons are several times faster than a table lookup. Bytes below tab wrap around.
            in_word = (self.data != ord(" ")) & (
                self.data - ord("\t") > ord("\r") - ord("\t")
            )
        else:
            in_word = np.frombuffer(content.translate(word_bytes), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(boundaries, self.text_offsets) // 2
        super().__init__(np.diff(self.offsets))
        self.hashes = self.hash_bytes(self.starts, self.ends)

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the full content of each byte range, eight bytes at a time."""

        def hash_blocks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            block_indices = positions >> 3
            shifts = (positions << 3 & 63).view(np.uint64)
            content = self._octets.take(block_indices) >> shifts
            content |= self._octets[1:].take(block_indices) << 64 - shifts
            content &= _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
            content += remaining_bytes.view(np.uint64) * GOLDEN
            return mix_hash(content)

        lengths = ends - starts
        hashes = hash_blocks(starts, lengths)
        over_8_bytes = np.flatnonzero(lengths > 8)
        starts = starts[over_8_bytes] + 8
        lengths = lengths[over_8_bytes] - 8
        tail_hashes = hash_blocks(starts, lengths)
        # Very few words exceed 16 bytes, so only those take the slower variable-length path.
        over_16_bytes = np.flatnonzero(lengths > 8)
        num_extra_blocks = (lengths[over_16_bytes] - 1) // 8
        range_indices = np.repeat(over_16_bytes, num_extra_blocks)
        block_offsets = concat_ranges(1, num_extra_blocks) * 8
        extra_hashes = hash_blocks(
            starts[range_indices] + block_offsets,
            lengths[range_indices] - block_offsets,
        )
        tail_hashes[over_16_bytes] += segment_sums(
            extra_hashes, lengths_to_offsets(num_extra_blocks)
        )
        hashes[over_8_bytes] = mix_hash(hashes[over_8_bytes] + tail_hashes)
        return hashes

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def window_counts(self, size: int) -> np.ndarray:
        """Count the sliding windows of ``size`` words in each text."""
        return np.maximum(self.counts - size + 1, 0)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every window of ``size`` words within a text."""
        window_starts = concat_ranges(self.offsets[:-1], self.window_counts(size))
        return window_starts, mix_hash(
            _polynomial_hashes(self.hashes, size)[window_starts]
        )

    def least_windows(self, size: int) -> np.ndarray:
        """Return the minimum hash over the ``windows`` of each text that has at least one."""
        bounds = np.column_stack([self.offsets[:-1], self.offsets[1:] - size + 1])
        bounds = bounds[self.counts >= size].ravel()
        hashes = mix_hash(_polynomial_hashes(self.hashes, size))
        return np.minimum.reduceat(hashes, bounds[bounds < len(hashes)])[::2]


def _polynomial_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute the polynomial hash of each window of ``size`` values by recursive doubling."""
    if size == 1:
        return hashes
    half = size // 2
    half_hashes = _polynomial_hashes(hashes, half)
    doubled = half_hashes[:-half] * pow(GOLDEN, half, 2**64) + half_hashes[half:]
    return doubled[:-1] * GOLDEN + hashes[size - 1 :] if size % 2 else doubled
