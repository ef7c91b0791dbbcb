"""Encode chunks of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import os
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges

# The concatenated token ids of several texts, and each text's offset into them.
Encoded = tuple[np.ndarray, np.ndarray]

# If whole-text and per-word encoding agree on this text, they are assumed to agree on all texts.
_PROBE_TEXT = " It's  a\tNew York\ntest, (of) THE .\r\n 1 2 Été!? \x0b- -\x0c end' "
_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(ord("À"), ord("ÿ") + 1)))
)
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[[:punct:]]*$"
_BATCH_SIZE = 2000
# About 400,000 words. The cache is cleared above this size, which costs time but changes no ids.
_MAX_CACHE_BYTES = 6 * 1024 * 1024


def read_tokenizer(name: str) -> str:
    """Read a tokenizer's JSON from a path that is absolute or relative to ``$TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_text(encoding="utf-8")


def _unpack(packed: Sequence[bytes]) -> Encoded:
    sizes = np.fromiter(map(len, packed), np.int64, len(packed))
    return np.frombuffer(b"".join(packed), np.uint32).astype("<u4"), lengths_to_offsets(
        sizes // 4
    )


def _concat_token_ids(
    encoded: Encoded, indices: np.ndarray, group_offsets: np.ndarray | slice
) -> Encoded:
    """Concatenate the ids of the texts at ``indices`` into groups delimited by ``group_offsets``."""
    ids, offsets = encoded
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    return (
        ids[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[group_offsets],
    )


class Encoder:
    """Encodes texts like ``Tokenizer.encode``, without added special tokens, truncation or padding.

    If the tokenizer ignores case and whitespace and splits off punctuation, each distinct word is
    encoded once and cached. Otherwise, texts are encoded whole.
    """

    def __init__(
        self, tokenizer_json: str, max_cache_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_bytes = max_cache_bytes
        self._forget()
        added_tokens = " ".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        probe_texts = [_PROBE_TEXT, added_tokens, added_tokens.upper()]
        per_word_ids = self._word_by_word(pa.array(probe_texts))[0]
        self.by_word = per_word_ids.tobytes() == b"".join(self._whole(probe_texts))

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the token ids and offsets for a chunk of texts."""
        if self.by_word:
            return self._word_by_word(texts)
        return _unpack(list(self._whole(texts.to_pylist())))

    def _whole(self, texts: Sequence[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), _BATCH_SIZE):
            batch = texts[start : start + _BATCH_SIZE]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()

    def _forget(self) -> None:
        # Flat arrays take a fraction of the memory that a dict of Python strings would.
        self._known, self._known_ids = pa.array([], pa.string()), _unpack([])

    def _learn(self, parts: pa.Array) -> None:
        ids, offsets = self._known_ids
        new_ids, new_offsets = _unpack(list(self._whole(parts.to_pylist())))
        self._known = pa.concat_arrays([self._known, parts])
        self._known_ids = np.append(ids, new_ids), np.append(
            offsets, len(ids) + new_offsets[1:]
        )

    def _remember(self, parts: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``parts``, encoding and caching misses."""
        if self._known.nbytes > self._remembered_bytes:
            self._forget()
        # Build the hash table on the chunk's parts, which are the smaller side.
        part_indices = pc.index_in(self._known, parts).fill_null(-1).to_numpy()
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices[part_indices >= 0]] = np.flatnonzero(
            part_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(parts.take(misses))
        return cache_indices

    def _by_stem(self, words: pa.Array) -> Encoded:
        """Encode 'Word,' as 'word' and ',' so that word variants share cache entries."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(words, punctuation)), words
        )
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")
        parts = pc.dictionary_encode(pa.concat_arrays([stems, suffixes]))
        cache_indices = self._remember(parts.dictionary.cast(pa.string()))
        interleaved = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        return _concat_token_ids(
            self._known_ids, cache_indices[interleaved], slice(None, None, 2)
        )

    def _word_by_word(self, texts: pa.Array) -> Encoded:
        word_lists = pc.ascii_split_whitespace(texts)
        words = pc.dictionary_encode(word_lists.flatten())
        vocabulary = self._by_stem(words.dictionary)
        return _concat_token_ids(
            vocabulary, words.indices.to_numpy(), word_lists.offsets.to_numpy()
        )
