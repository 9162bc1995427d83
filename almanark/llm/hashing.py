"""64-bit hashes of words and word n-grams, as NumPy arrays."""

from collections.abc import Sequence

import numpy as np
import xxhash

from almanark.session import register_module_by_value

register_module_by_value(__name__)

# The odd multipliers of the SplitMix64 generator.
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int, family: int = 0) -> np.ndarray:
    """Hash each sliding window of ``length`` word hashes by recursively combining the hashes of its two halves.

    Hash families 0 and 1 are independent of each other.
    """
    if length == 1:
        return hashes
    shift = length // 2
    half_hashes = window_hashes(hashes, length - shift, family)
    mixed = half_hashes[:-shift] * _MULTIPLIERS[family]
    mixed ^= mixed >> 29
    mixed += half_hashes[shift:]
    mixed *= _MULTIPLIERS[2]
    mixed ^= mixed >> 32
    return mixed
