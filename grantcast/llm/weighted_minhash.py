"""Improved consistent weighted sampling (Ioffe 2010) for estimating weighted Jaccard similarity.

A weighted set is an ascending array of distinct 64-bit keys and a parallel array of weights.
"""

from __future__ import annotations

import numpy as np

from grantcast.llm.shingles import mix_bits

_KEY_BATCH_SIZE = 128


class BandSampler:
    """Draws samples whose collision probability equals the similarity of two weighted sets.

    Each key needs three random numbers per sample, each a separate 64-bit hash of the seed, key and
    sample. Selecting one of n keys depends on one-in-n tail events, so reusing numbers from a
    shared pool would bias selection towards one high-weight key over many low-weight keys.
    """

    def __init__(self, bands: int, samples_per_band: int, seed: int):
        salts = np.random.SeedSequence(seed).generate_state(
            3 * bands * samples_per_band, np.uint64
        )
        self._bands = bands
        self._salts = salts.reshape(3, 1, -1)

    def samples(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of the selected key and its quantised weight for each sample."""
        starts = range(0, len(keys), _KEY_BATCH_SIZE)
        batches = (slice(start, start + _KEY_BATCH_SIZE) for start in starts)
        minima, hashes = zip(
            *(self._winners(keys[batch], weights[batch]) for batch in batches)
        )
        return np.take_along_axis(
            np.array(hashes), np.argmin(minima, axis=0)[None], axis=0
        )[0]

    def band_keys(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per LSH band, combining the band's index and samples."""
        hashes = np.arange(self._bands, dtype=np.uint64)
        for samples in self.samples(keys, weights).reshape(-1, self._bands):
            hashes = mix_bits(mix_bits(hashes) ^ samples)
        return hashes.view(np.int64)

    def _winners(
        self, keys: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        step_bits, scale_bits, offset_bits = _splitmix64(
            _splitmix64(keys.copy())[:, None] ^ self._salts
        )
        step = _gamma(step_bits)
        log_scale = np.log(_gamma(scale_bits))
        offset, _ = _uniforms(offset_bits)
        levels = np.floor(np.log(weights, dtype=np.float32)[:, None] / step + offset)
        log_scores = log_scale - step * (levels - offset + 1)
        min_idx = log_scores.argmin(axis=0), np.arange(log_scores.shape[1])
        selected_levels = levels[min_idx].astype(np.int64).view(np.uint64)
        return log_scores[min_idx], keys[min_idx[0]] ^ mix_bits(selected_levels)


def weighted_intersection(
    keys: np.ndarray,
    weights: np.ndarray,
    other_keys: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum the smaller weight of each key shared by two non-empty weighted sets."""
    indices = np.minimum(keys.searchsorted(other_keys), len(keys) - 1)
    min_weights = np.minimum(weights[indices], other_weights)
    return min_weights[keys[indices] == other_keys].sum(dtype=np.float64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place. Unlike ``mix_bits``, it has full avalanche."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _uniforms(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert the 32-bit halves of each hash to two uniform draws in the open interval (0, 1)."""
    draws = hashes.view(np.uint32).astype(np.float32)
    draws += 0.5
    # Scale by just under 2**-32 so that values rounded up to 2**32 stay below 1.
    draws *= 2.0**-32 - 2.0**-56
    return draws[:, ::2], draws[:, 1::2]


def _gamma(hashes: np.ndarray) -> np.ndarray:
    """Convert each hash to a positive Gamma(2, 1) draw."""
    return -np.log(np.multiply(*_uniforms(hashes)))
