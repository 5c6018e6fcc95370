"""Weighted MinHash signatures and exact weighted Jaccard similarity for sets of 64-bit keys."""

from collections.abc import Sequence

import numpy as np

from duewatch.llm.arrays import sizes_to_offsets, ranges
from duewatch.llm.fingerprints import mix

_KEY_BATCH_SIZE = 128


def compute_weighted_minhash(
    keys: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a signature whose per-hash collision probability is the weighted Jaccard similarity.

    See Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", ICDM 2010. The
    random variates are derived from each key, so no shared lookup table is needed.
    """
    seeds = mix(np.arange(5 * num_hashes)).astype(np.uint32).reshape(5, num_hashes, 1)
    signature = np.zeros(num_hashes, np.uint64)
    min_cost = np.full(num_hashes, np.inf)
    hash_ids = np.arange(num_hashes)
    for start in range(0, len(keys), _KEY_BATCH_SIZE):
        batch = slice(start, start + _KEY_BATCH_SIZE)
        uniform = _hash_to_uniform(keys[batch], seeds)
        rate = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        level = np.floor(np.log(weights[batch]) / rate + uniform[4])
        cost = np.log(scale) - rate * (level - uniform[4] + 1)
        min_indices = cost.argmin(axis=1)
        is_new_min = cost[hash_ids, min_indices] < min_cost
        min_cost[is_new_min] = cost[hash_ids, min_indices][is_new_min]
        samples = keys[batch][min_indices] + level[hash_ids, min_indices].astype(
            np.int64
        ).view(np.uint64)
        signature[is_new_min] = samples[is_new_min]
    return signature


def compute_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Split the signature into `num_bands` equal LSH bands and return one key per band."""
    positional_hashes = mix(signature + mix(np.arange(len(signature))))
    return positional_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)


class WeightedSets:
    """A collection of non-empty weighted sets, indexed in input order."""

    def __init__(self, keys: Sequence[np.ndarray], weights: Sequence[np.ndarray]):
        self._sizes = np.array([len(members) for members in keys])
        self._offsets = sizes_to_offsets(self._sizes)
        unique_keys, self._features = np.unique_inverse(np.concatenate(keys))
        self._weights = np.concatenate(weights, dtype=np.float64)
        self._dense = np.zeros(len(unique_keys))
        self.totals = np.add.reduceat(self._weights, self._offsets[:-1])

    def similarity(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the weighted Jaccard similarity, sum(min) / sum(max), of `probe` to each candidate."""
        probe_slice = slice(*self._offsets[probe : probe + 2])
        candidate_entries = ranges(self._offsets[candidates], self._sizes[candidates])
        self._dense[self._features[probe_slice]] = self._weights[probe_slice]
        min_weights = np.minimum(
            self._dense[self._features[candidate_entries]],
            self._weights[candidate_entries],
        )
        self._dense[self._features[probe_slice]] = 0
        overlap = np.add.reduceat(
            min_weights, sizes_to_offsets(self._sizes[candidates])[:-1]
        )
        return overlap / (self.totals[probe] + self.totals[candidates] - overlap)


def _hash_to_uniform(keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Hash each seed and key pair to the open interval (0, 1) using MurmurHash3's multipliers."""
    bits = seeds ^ keys.astype(np.uint32)
    bits *= np.uint32(0x85EBCA6B)
    bits ^= bits >> 15
    bits += (keys >> 32).astype(np.uint32)
    bits *= np.uint32(0xC2B2AE35)
    bits >>= 8
    bits |= 1
    return bits.view(np.int32).astype(np.float32) * np.float32(2**-24)
