"""Word splitting, shingling and hashing of UTF-8 text for operators that run in Python workers."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's `xxhash64`, so these hashes can be reproduced in SQL.
SEED = 42

# An odd base for polynomial hashes modulo 2**64, and its modular inverse.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Bit masks that select the lowest 0 to 8 bytes, indexed by byte count.
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))


def split_lowercase_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return text.lower().split()


def iter_shingles(words: Sequence[bytes], size: int) -> Iterator[bytes]:
    """Iterate over space-joined shingles of `size` words.

    Input shorter than `size` yields a single shingle, and empty input yields none.
    """
    return map(
        b" ".join, zip(*(words[start:] for start in range(min(size, len(words)))))
    )


def hashes(values: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    return np.fromiter(map(xxh64_intdigest, values, repeat(SEED)), "<u8")


def find_word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    in_word = np.frombuffer((b" %b " % text).translate(_IS_WORD_BYTE), bool)
    (boundaries,) = (in_word[1:] != in_word[:-1]).nonzero()
    return boundaries[::2], boundaries[1::2]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> 32)) * _BASE
    return values ^ (values >> 32)


def hash_words(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each lowercased word, given its offsets from `find_word_spans`.

    Nearly all words fit in 16 bytes; these are read as two integers to avoid object allocation.
    """
    padded = text.lower() + bytes(16)
    lengths = ends - starts
    uint64_view = np.ndarray(len(text) + 9, "<u8", padded, strides=(1,))
    heads = uint64_view[starts] & _LOW_BYTES.take(lengths, mode="clip")
    tails = uint64_view[starts + 8] & _LOW_BYTES.take(lengths - 8, mode="clip")
    hashed = _mix_bits(_mix_bits(heads) + tails) + lengths.view(np.uint64)
    (long_idx,) = (lengths > 16).nonzero()
    hashed[long_idx] = hashes(
        padded[start:end] for start, end in zip(starts[long_idx], ends[long_idx])
    )
    return hashed


def rolling_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial rolling hash of each window of `length` words using prefix sums."""
    powers, inv_powers = (
        np.full(len(word_hashes), base, np.uint64).cumprod()
        for base in (_BASE, _INVERSE)
    )
    sums = np.zeros(len(word_hashes) + 1, np.uint64)
    (word_hashes * powers).cumsum(out=sums[1:])
    return (sums[length:] - sums[:-length]) * inv_powers[
        : len(word_hashes) - length + 1
    ]
