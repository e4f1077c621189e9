"""A vectorised cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

import numpy as np

from samefirm.llm.words import mix

SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500


class CuckooFilter:
    """A set of random 64-bit keys, each stored as a 16-bit fingerprint in one of two buckets.

    There are no false negatives, and the false positive rate is at most about 1 in 8,000.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, SLOTS_PER_BUCKET)

    @classmethod
    def holding(cls, keys: np.ndarray, n_buckets: int = 1) -> "CuckooFilter":
        """Build a filter from ``keys``, doubling ``n_buckets`` (a power of two) until all fit."""
        while not (cuckoo := cls(np.zeros(n_buckets * SLOTS_PER_BUCKET, "<u2"))).insert(
            keys
        ):
            n_buckets *= 2
        return cuckoo

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        """Deserialise a filter written by :meth:`to_bytes`."""
        return cls(np.frombuffer(data, "<u2").copy())

    def to_bytes(self) -> bytes:
        """Serialise the slots. A value of 0 marks an empty slot."""
        return self.slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each key may be in the set."""
        buckets, fingerprints = self._locate(keys)
        candidates = np.hstack(
            [self.slots[buckets], self.slots[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def share_buckets(self, keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
        """Return whether each key has the same primary bucket as any of ``other_keys``."""
        is_occupied = np.zeros(len(self.slots), bool)
        is_occupied[self._locate(other_keys)[0]] = True
        return is_occupied[self._locate(keys)[0]]

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False on overflow, which loses fingerprints and requires a rebuild.

        Each iteration inserts one fingerprint per target bucket, evicting another if the bucket is
        full. Evicted and still-pending fingerprints try their alternate bucket next.
        """
        if len(keys) > self.slots.size - np.count_nonzero(self.slots):
            return False
        buckets, fingerprints = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            target_buckets, insert_idx = np.unique(buckets, return_index=True)
            is_free = self.slots[target_buckets] == 0
            evict_slots = rng.integers(SLOTS_PER_BUCKET, size=len(target_buckets))
            slot_idx = target_buckets, np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), evict_slots
            )
            self.slots[slot_idx], fingerprints[insert_idx] = (
                fingerprints[insert_idx],
                self.slots[slot_idx],
            )
            is_pending = fingerprints != 0
            buckets = self._other(buckets, fingerprints)[is_pending]
            fingerprints = fingerprints[is_pending]
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys. Deleting a key that is not in the set may remove another's fingerprint."""
        buckets, fingerprints = self._locate(keys)
        while len(fingerprints):
            in_bucket = (self.slots[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, fingerprints))
            target_buckets, delete_idx = np.unique(buckets, return_index=True)
            matches = self.slots[target_buckets] == fingerprints[delete_idx, None]
            if not matches.any(axis=1).all():
                raise KeyError("a key to delete is not in the filter")
            self.slots[target_buckets, matches.argmax(axis=1)] = 0
            buckets = np.delete(buckets, delete_idx)
            fingerprints = np.delete(fingerprints, delete_idx)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)
        return keys & np.uint64(len(self.slots) - 1), fingerprints

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix(fingerprints.astype(np.uint64)) & np.uint64(len(self.slots) - 1)
        )
