"""A cuckoo filter: a compact probabilistic set of hashes that, unlike a Bloom filter, supports deletion.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom" (2014).
"""

import random

import numpy as np

SLOTS_PER_BUCKET = 4

_MAX_KICKS = 500


class CuckooFilter:
    """Stores a 16-bit fingerprint of each 64-bit hash in one of two candidate buckets, with a stash for overflow.

    There are no false negatives, and the false positive rate is about 1 in 10,000. Only hashes currently in the filter
    may be removed.
    """

    def __init__(self, buckets: int, state: bytes | None = None):
        if buckets < 1 or buckets & (buckets - 1):
            raise ValueError(
                f"The number of buckets must be a power of two, got {buckets}"
            )
        num_bytes = 2 * SLOTS_PER_BUCKET * buckets
        state = state or bytes(num_bytes)
        self._slots = (
            np.frombuffer(state[:num_bytes], "<u2")
            .reshape(buckets, SLOTS_PER_BUCKET)
            .copy()
        )
        self._stash = np.frombuffer(state[num_bytes:], "<i8").tolist()

    def state(self) -> bytes:
        return self._slots.tobytes() + np.array(self._stash, "<i8").tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, primary_buckets = self._locate(hashes)
        found = np.zeros(len(hashes), bool)
        for buckets in (primary_buckets, self._other(primary_buckets, fingerprints)):
            found |= (self._slots[buckets] == fingerprints[:, None]).any(axis=1)
            found |= np.isin(buckets << 16 | fingerprints, self._stash)
        return found

    def add(self, hashes: np.ndarray) -> None:
        rng = random.Random(0)
        for fingerprint, bucket in np.column_stack(
            self._locate(np.sort(hashes))
        ).tolist():
            if self._replace(bucket, 0, fingerprint):
                continue
            for _ in range(_MAX_KICKS):
                bucket = self._other(bucket, fingerprint)
                if self._replace(bucket, 0, fingerprint):
                    break
                slot = rng.randrange(SLOTS_PER_BUCKET)
                self._slots[bucket, slot], fingerprint = fingerprint, int(
                    self._slots[bucket, slot]
                )
            else:
                self._stash.append(bucket << 16 | fingerprint)

    def remove(self, hashes: np.ndarray) -> None:
        for fingerprint, bucket in np.column_stack(
            self._locate(np.sort(hashes))
        ).tolist():
            alt_bucket = self._other(bucket, fingerprint)
            if not (
                self._replace(bucket, fingerprint, 0)
                or self._replace(alt_bucket, fingerprint, 0)
            ):
                entry = bucket << 16 | fingerprint
                self._stash.remove(
                    entry if entry in self._stash else alt_bucket << 16 | fingerprint
                )

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's fingerprint and primary bucket. Fingerprints are never 0, which marks an empty slot."""
        return np.maximum(hashes & 0xFFFF, 1), hashes >> 16 & len(self._slots) - 1

    def _other(self, bucket, fingerprint):
        return (bucket ^ fingerprint * 0x5BD1E995 >> 8) & len(self._slots) - 1

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self._slots[bucket].tolist()
        if old in slots:
            self._slots[bucket, slots.index(old)] = new
        return old in slots
