"""Arithmetic on bit slices.

Bit-sliced integers are arrays of 64-bit words. The first axis is the bit position in two's
complement, least significant first. The last axis holds the rows, packed 64 per word.
"""

from __future__ import annotations

import numpy as np

_DIGIT_BITS = 8
_STRIP_WORDS = 32


def pack(flags: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into bitmaps."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def to_bit_slices(codes: np.ndarray) -> np.ndarray:
    """Convert a (rows, attributes) matrix to bit slices of shape (bits, attributes, words)."""
    num_bits = max(int(codes.max()), ~int(codes.min())).bit_length() + 1
    return np.stack([pack((codes.T >> bit) & 1 == 1) for bit in range(num_bits)])


def weighted_sums(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted attribute sums per weight row, with shape (bits, weight rows, words)."""
    weights = weights[:, : slices.shape[1]]
    num_bits = (
        len(slices) + int(np.abs(weights.astype(float)).sum(axis=1).max()).bit_length()
    )
    if num_bits > 64:
        raise OverflowError(
            "inner products may exceed 64 bits; quantize with a smaller scale"
        )
    sign_extended = slices[np.minimum(np.arange(num_bits), len(slices) - 1)]
    starts = range(0, slices.shape[2], _STRIP_WORDS)
    strip_sums = [
        _sum_strip(sign_extended[:, :, start : start + _STRIP_WORDS], weights)
        for start in starts
    ]
    return np.concatenate(strip_sums, axis=2)


def top_k_mask(slices: np.ndarray, candidate_mask: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of the ``k`` largest candidates; ties go to the earlier rows."""
    selected = np.zeros_like(candidate_mask)
    tied = candidate_mask
    for ranking_slice in ~slices[-1], *slices[-2::-1]:
        greater = tied & ranking_slice
        within_k = _popcount(selected | greater) <= k
        selected = np.where(within_k, selected | greater, selected)
        tied = np.where(within_k, tied & ~greater, greater)
    # Rows that are still tied have equal values, so fill the remaining slots in row order.
    is_tied = _unpack(tied)
    tie_ranks = np.cumsum(is_tied, axis=1, dtype=np.int32)
    return _unpack(selected) | (is_tied & (tie_ranks <= k - _popcount(selected)))


def values_at(
    slices: np.ndarray, series_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Decode the integers at the given (middle-axis index, row index) pairs."""
    bits = (
        slices[:, series_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64)
    ) & np.uint64(1)
    bit_weights = [1 << bit for bit in range(len(slices) - 1)] + [
        -1 << (len(slices) - 1)
    ]
    return np.array(bit_weights, np.int64) @ bits.astype(np.int64)


def _sum_strip(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute weighted sums by carry-save addition, propagating carries only once at the end."""
    num_bits, _, num_words = slices.shape
    sums, carries = np.zeros((2, num_bits, len(weights), num_words), np.uint64)
    for attribute, weight in zip(slices.swapaxes(0, 1), weights.T):
        magnitude = np.abs(weight)
        sign_mask = np.repeat(
            (weight >> 63).view(np.uint64)[:, None], num_words, axis=1
        )
        for shift in range(0, int(magnitude.max()).bit_length(), _DIGIT_BITS):
            digits = (magnitude >> shift) % (1 << _DIGIT_BITS)
            term = _multiples(_shift_left(attribute, shift), digits.max()).take(
                digits, axis=1
            )
            # Two's complement negation: invert the bits and add one via the unused lowest carry.
            term ^= sign_mask
            half_sum = sums ^ carries
            majority = (sums & carries) | (half_sum & term)
            sums = half_sum ^ term
            carries[0], carries[1:] = sign_mask, majority[:-1]
    return _add(sums, carries)


def _multiples(slices: np.ndarray, max_multiplier: int) -> np.ndarray:
    """Tabulate multiples 0 to at least ``max_multiplier`` along a new middle axis, by doubling."""
    table = np.zeros_like(slices)[:, None]
    for bit in range(int(max_multiplier).bit_length()):
        table = np.concatenate(
            [table, _add(table, _shift_left(slices, bit)[:, None])], axis=1
        )
    return table


def _add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sums, carries = left ^ right, left & right
    for bit in range(1, len(sums) - 1):
        carries[bit] |= sums[bit] & carries[bit - 1]
    sums[1:] ^= carries[:-1]
    return sums


def _shift_left(slices: np.ndarray, shift: int) -> np.ndarray:
    return np.concatenate([np.zeros_like(slices[:shift]), slices])[: len(slices)]


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, keepdims=True, dtype=np.int64)


def _unpack(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)
