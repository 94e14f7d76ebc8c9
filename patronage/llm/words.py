"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from patronage.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    texts_to_byte_buffer,
)

# The Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Words up to this length use vectorized hashing, eight bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``distinct[tokens[bounds[i] : bounds[i + 1]]]``.

    ``places`` holds each token's starting character offset within its text.
    """

    distinct: pa.Array
    tokens: np.ndarray
    bounds: np.ndarray
    places: np.ndarray


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, and each text's offsets into the hashes.

    Texts are split on ASCII whitespace, and only A to Z are lowercased.
    """
    # Trailing spaces separate the texts and keep an eight-byte read in bounds from any position in a word.
    data, text_offsets = texts_to_byte_buffer(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " " * 8)
    )
    word_boundaries = np.flatnonzero(
        np.diff((data != 0x20) & ((data < 0x09) | (data > 0x0D)), prepend=False)
    )
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)

    hashes, pending = extend_hash(
        np.uint64(0), (ends - starts).view(np.uint64)
    ), np.arange(len(starts))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        positions = starts[pending] + offset
        bytes_left = ends[pending] - positions
        word_bytes = uint64_view[positions] << (64 - 8 * bytes_left.clip(max=8)).view(
            np.uint64
        )
        hashes[pending] = extend_hash(
            np.uint64(0), extend_hash(hashes[pending], word_bytes)
        )
        pending = pending[bytes_left > 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]]) for index in pending
    ]
    return hashes, np.searchsorted(starts, text_offsets)


def tokenize_letter_runs(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into runs of Unicode letters, lowercased and encoded as UTF-32."""
    code_points = np.frombuffer(
        str(texts_to_byte_buffer(texts)[0].data, "utf-8").encode("utf-32-le"), np.uint32
    )
    lowercase_lookup = np.bincount(code_points, minlength=1).astype(np.uint32)
    for code in np.flatnonzero(lowercase_lookup):
        lowercase_lookup[code] = ord(chr(code).lower()[0]) if chr(code).isalpha() else 0
    return _split_letter_runs(
        lowercase_lookup[code_points],
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def hash_binary_values(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def extend_hash(hashes: np.ndarray | np.uint64, values: np.ndarray) -> np.ndarray:
    """Return the updated hash of each sequence after appending one value."""
    mixed = (hashes ^ values) * _MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def _split_letter_runs(
    code_points: np.ndarray, text_offsets: np.ndarray
) -> TokenizedTexts:
    """Split concatenated texts into words, given code points in which every non-letter is 0."""
    is_letter = code_points != 0
    is_word_start = is_letter.copy()
    is_word_start[1:] &= ~is_letter[:-1]
    text_starts = text_offsets[text_offsets < len(code_points)]
    is_word_start[text_starts] = is_letter[text_starts]
    letters = code_points[is_letter]
    encoded = to_binary_array(
        letters, np.append(np.flatnonzero(is_word_start[is_letter]), len(letters))
    ).dictionary_encode()
    positions = np.flatnonzero(is_word_start)
    token_offsets = np.searchsorted(positions, text_offsets)
    positions -= np.repeat(text_offsets[:-1], np.diff(token_offsets))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), token_offsets, positions
    )
