"""A log-frequency Bloom filter that stores approximate counts of 64-bit keys in about two bytes each.

See Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). Each count is quantised to a *level*,
floor(log2(count)) + 1, and the key is inserted once for each level up to its own. A lookup probes the levels in
order until the first miss, so a level is never underestimated, and each extra level requires a false positive.
All bits of a probe are in the same 64-bit word, so it takes a single memory access.
"""

import numpy as np

from tallyhouse.llm.texts import GOLDEN_GAMMA, mix64

# Together these give a false positive rate of about 1% per probe.
_BITS_PER_ENTRY = 12
_BITS_PER_PROBE = 5
_LEVEL_SALTS = GOLDEN_GAMMA * np.arange(1, 64, dtype=np.uint64)
# The midpoint of each level's count range: 0, 1, 2 to 3, 4 to 7 and so on.
_LEVEL_COUNT_ESTIMATES = np.concatenate(
    [[0.0], 1.5 * 2.0 ** np.arange(len(_LEVEL_SALTS)) - 0.5]
)
_HALF_WORD_BITS = np.uint64(32)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the distinct `keys` and their `counts`, and return it as an array of 64-bit words."""
    levels = np.frexp(counts.astype(np.float64))[1]
    words = np.zeros(int(levels.sum()) * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level, salt in enumerate(_LEVEL_SALTS[: levels.max(initial=0)]):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(words, *_probe(keys, salt, np.uint64(len(words))))
    return words


def estimate_counts(
    words: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Estimate each key's count as its level's midpoint. `offsets` and `lengths` locate its filter in `words`."""
    levels = np.zeros(len(keys), np.intp)
    active_indices = np.arange(len(keys))
    for level, salt in enumerate(_LEVEL_SALTS, 1):
        word_indices, masks = _probe(keys, salt, lengths)
        hits = np.flatnonzero(words[offsets + word_indices] & masks == masks)
        active_indices = active_indices[hits]
        keys = keys[hits]
        offsets = offsets[hits]
        lengths = lengths[hits]
        if not len(keys):
            break
        levels[active_indices] = level
    return _LEVEL_COUNT_ESTIMATES[levels]


def scale_hashes(hashes: np.ndarray, size: np.ndarray | np.uint64) -> np.ndarray:
    """Map hashes uniformly to the range [0, `size`), preserving order. `size` must be at most 2^32."""
    return ((hashes >> _HALF_WORD_BITS) * size >> _HALF_WORD_BITS).view(np.int64)


def _probe(
    keys: np.ndarray, salt: np.uint64, lengths: np.ndarray | np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys + salt)
    masks = np.zeros_like(hashes)
    for bit in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * bit) & np.uint64(63))
    return scale_hashes(hashes, lengths), masks
