"""Bit-sliced Hamming distance search, comparing one fingerprint with 64 others at a time.

Fingerprints are transposed into bit planes in blocks of 64: word b of a block holds bit b of every fingerprint,
one per *lane*. The 64 distance counters are also bit-sliced, with one word per counter bit.
"""

import numpy as np

from creditloom.llm.arrays import ranges

BITS = LANES = 64
_ALL_LANES = np.uint64(2**LANES - 1)
_PLANES_BETWEEN_CHECKS = 8


def find_close_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of fingerprint pairs within Hamming distance ``radius``.

    Fingerprints must be grouped into contiguous buckets of ``bucket_sizes``. All matches within a bucket are found.
    Small buckets share a block, so cross-bucket pairs may also be returned; these are within ``radius`` too.
    """
    positions = np.arange(len(fingerprints))
    bucket_start = np.repeat(np.cumsum(bucket_sizes) - bucket_sizes, bucket_sizes)
    first_block = bucket_start // LANES
    block_count = np.where(
        positions > bucket_start, (positions - 1) // LANES - first_block + 1, 0
    )
    probes = np.repeat(positions, block_count)
    blocks = ranges(first_block, block_count)
    preceding_lanes = _ALL_LANES >> np.maximum((blocks + 1) * LANES - probes, 0).astype(
        np.uint64
    )
    matches, lane_masks = find_lanes_within_radius(
        to_bit_planes(fingerprints),
        fingerprints[probes],
        blocks,
        preceding_lanes,
        radius,
    )
    match_indices, lane_indices = np.nonzero(unpack_bits(lane_masks))
    return (
        probes[matches][match_indices],
        blocks[matches][match_indices] * LANES + lane_indices,
    )


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: ``planes[b, k]`` holds bit b of fingerprints 64k to 64k + 63."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(
        np.ascontiguousarray(unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block; return matching probe indices and their lane masks.

    Counters are initialized to overflow at ``radius + 1`` differing bits, which clears the lane's mask
    bit. A comparison is pruned once its mask is zero.
    """
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter_bits = [
        np.full(len(probes), _ALL_LANES if bias >> i & 1 else 0, np.uint64)
        for i in range(width)
    ]
    probe_indices = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        low_diff, high_diff = (
            planes[b][blocks] ^ (probes >> np.uint64(b) & 1) * _ALL_LANES
            for b in (bit, bit + 1)
        )
        counter_bits[0], carry = _carry_save_add(counter_bits[0], low_diff, high_diff)
        for i in range(1, width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active_indices = np.flatnonzero(lane_masks)
            probe_indices, probes, blocks, lane_masks, *counter_bits = (
                state[active_indices]
                for state in (probe_indices, probes, blocks, lane_masks, *counter_bits)
            )
    return probe_indices, lane_masks


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)
