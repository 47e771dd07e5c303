"""Bit-sliced Hamming distance search over the fingerprints within a single task.

Fingerprints are transposed into bit planes in blocks of 64: word ``b`` of a block holds bit ``b``
of each fingerprint. One machine operation then compares a query bit against a whole block. The 64
distances accumulate in bit-sliced counters that overflow as soon as the radius is exceeded.
"""

from collections.abc import Iterator

import numpy as np

_LANES = 64
_ALL_ONES = np.uint64(2**64 - 1)
_ONE = np.uint64(1)
_BLOCKS_PER_BATCH = 2**14

# Fingerprints in a bucket share contiguous bit ranges. Each group takes one bit from every byte,
# so the first groups can detect differences regardless of where those ranges are.
_PLANE_GROUPS = [range(offset, 64, 8) for offset in range(8)]


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so ``planes[bit, block]`` holds that bit of each fingerprint, one per lane."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    packed = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def _low_bits_mask(num_bits: np.ndarray) -> np.ndarray:
    partial_mask = (_ONE << num_bits.clip(0, _LANES - 1).astype(np.uint64)) - _ONE
    return np.where(num_bits >= _LANES, _ALL_ONES, partial_mask)


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's active lanes; return matching query indices and lanes."""
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(queries)), np.uint64)
    counters[[digit for digit in range(counter_bits) if initial_count >> digit & 1]] = (
        _ALL_ONES
    )
    indices = np.arange(len(queries))
    for group in _PLANE_GROUPS:
        query, block = queries[indices], blocks[indices]
        diffs = [
            planes[bit, block] ^ ((query >> np.uint64(bit) & _ONE) * _ALL_ONES)
            for bit in group
        ]
        for diff_a, diff_b in zip(diffs[::2], diffs[1::2], strict=True):
            # A carry-save adder consumes two planes and propagates a single carry.
            partial_sum = counters[0] ^ diff_a
            carry = (counters[0] & diff_a) | (partial_sum & diff_b)
            counters[0] = partial_sum ^ diff_b
            for digit in range(1, counter_bits):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            lane_mask = lane_mask & ~carry
        # Prune blocks in which every lane has overflowed.
        active = lane_mask != 0
        indices = indices[active]
        lane_mask = lane_mask[active]
        counters = counters[:, active]
    match_rows, lanes = np.nonzero(_unpack_bits(lane_mask))
    return indices[match_rows], lanes


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` within Hamming distance ``radius``."""
    planes = _to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    first_block = starts // _LANES
    block_counts = np.where(ends > starts, (ends - 1) // _LANES - first_block + 1, 0)
    all_rows = np.repeat(starts - 1, block_counts)
    all_blocks = np.arange(len(all_rows)) + np.repeat(
        first_block + block_counts - np.cumsum(block_counts), block_counts
    )
    for offset in range(0, len(all_rows), _BLOCKS_PER_BATCH):
        rows = all_rows[offset : offset + _BLOCKS_PER_BATCH]
        blocks = all_blocks[offset : offset + _BLOCKS_PER_BATCH]
        base = blocks * _LANES
        lane_mask = _low_bits_mask(ends[rows] - base) & ~_low_bits_mask(
            starts[rows] - base
        )
        indices, lanes = _within_radius(
            planes, fingerprints[rows], blocks, lane_mask, radius
        )
        yield rows[indices], base[indices] + lanes
