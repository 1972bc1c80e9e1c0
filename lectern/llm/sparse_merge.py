"""Chi-squared divergence between two sparse count vectors, computed within a task.

Each count is converted to the smoothed, scaled probability ``1 + floor(SCALE * (count + 1) / mass)``. A term adds
``floor((p - q) ** 2 / q)`` to the divergence of ``p`` from ``q``. All arithmetic is exact in 64-bit integers.
"""

import zlib
from typing import NamedTuple, Self

import numpy as np

SCALE = 10**9
_SCALE_FACTORS = (1000, 1000, 1000)


class SparseCounts(NamedTuple):
    """A sparse vector of term ids, sorted ascending, and their counts."""

    ids: np.ndarray
    counts: np.ndarray

    def packed(self) -> bytes:
        """Delta-encode and compress to about one byte per term, since id deltas and most counts are small."""
        values = np.concatenate([np.diff(self.ids, prepend=0), self.counts]).astype(
            "<i8"
        )
        return zlib.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), level=1)

    @classmethod
    def unpacked(cls, data: bytes) -> Self:
        byte_planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)
        deltas, counts = np.ascontiguousarray(byte_planes.T).view("<i8").reshape(2, -1)
        return cls(np.cumsum(deltas), counts)


def distances(
    left: SparseCounts,
    left_mass: int,
    right: SparseCounts,
    right_mass: int,
    vocab_size: int,
) -> tuple[int, int]:
    """Return the divergence of ``left`` from ``right``, and the reverse, summed over all ``vocab_size`` terms."""
    if len(left.ids) > len(right.ids):
        return distances(right, right_mass, left, left_mass, vocab_size)[::-1]
    left_indices, right_indices = intersect_sorted(left.ids, right.ids)
    p = scaled_probabilities(left.counts, left_mass)
    q = scaled_probabilities(right.counts, right_mass)
    p_unseen = scaled_probabilities(np.zeros(1, np.int64), left_mass)
    q_unseen = scaled_probabilities(np.zeros(1, np.int64), right_mass)
    num_unseen = vocab_size - len(p) - len(q) + len(left_indices)
    # Terms in both vectors, left only, right only, and neither, each with its weight in the sum.
    cases = [
        (p[left_indices], q[right_indices], 1),
        (np.delete(p, left_indices), q_unseen, 1),
        (p_unseen, np.delete(q, right_indices), 1),
        (p_unseen, q_unseen, num_unseen),
    ]
    forward = sum(
        weight * int(((p_probs - q_probs) ** 2 // q_probs).sum())
        for p_probs, q_probs, weight in cases
    )
    reverse = sum(
        weight * int(((p_probs - q_probs) ** 2 // p_probs).sum())
        for p_probs, q_probs, weight in cases
    )
    return forward, reverse


def scaled_probabilities(counts: np.ndarray, mass: int) -> np.ndarray:
    """Compute smoothed probabilities by long division, since ``SCALE`` times a frequent word's count can overflow int64."""
    quotient, remainder = np.divmod(counts + 1, max(mass, 1))
    for factor in _SCALE_FACTORS:
        digits, remainder = np.divmod(remainder * factor, max(mass, 1))
        quotient = quotient * factor + digits
    return quotient + 1


def intersect_sorted(
    shorter: np.ndarray, longer: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in each of two ascending arrays.

    Each value of ``shorter`` is located in ``longer`` by galloping search, starting from an earlier value's position.
    Values are processed in halving strides so that all searches within a stride can be vectorized.
    """
    padded = np.append(longer, np.iinfo(np.int64).max)
    positions = np.zeros(len(shorter) + 1, np.int64)
    for bit in reversed(range(len(shorter).bit_length())):
        indices = np.arange(1 << bit, len(shorter) + 1, 2 << bit)
        positions[indices] = _galloping_search(
            padded, positions[indices - (1 << bit)], shorter[indices - 1]
        )
    matches = np.flatnonzero(padded[positions[1:]] == shorter)
    return matches, positions[1:][matches]


def _galloping_search(
    values: np.ndarray, starts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Find the first index from each start whose value is >= its target, by exponential then binary search."""
    positions, step = starts.copy(), np.ones_like(starts)

    def is_below_target() -> np.ndarray:
        return values.take(positions + step - 1, mode="clip") < targets

    while (below_target := is_below_target()).any():
        positions += step * below_target
        step <<= below_target
    while (step := step >> 1).any():
        positions += step * is_below_target()
    return positions
