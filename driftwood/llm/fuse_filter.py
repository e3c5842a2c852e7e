"""Static binary-fuse filters over 64-bit digests, built and asked in numpy.

A filter holds a 16-bit fingerprint per key in about 1.13 slots (2.3 bytes a
key), has no false negatives and answers yes for one foreign key in 65,536.
"""

from __future__ import annotations

import math

import numpy as np

HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("segments", "<u4")])
TRIES = 100


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Keys with all bits mixed (the finaliser of MurmurHash3)."""
    h = keys.astype(np.uint64) + np.uint64(seed)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def slots(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three slots of each hash, in three consecutive segments."""
    first = ((hashes >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    inner = np.uint64(segment - 1)
    return np.stack([(first + np.uint64(i)) * np.uint64(segment)
                     + ((hashes >> np.uint64(s)) & inner) for i, s in enumerate((0, 14, 28))]
                    ).astype(np.int64)


def prints(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.uint16)


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of 64-bit keys, as bytes; repeated keys count once."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(2, len(keys))
    segment = min(1 << 14, 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    slack = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(n * slack / segment) - 2) + 1
    for seed in range(TRIES):
        table = _peeled(mixed(keys, seed), segment, segments)
        if table is not None:
            return np.array([(seed, segment, segments)], HEADER).tobytes() + table.tobytes()
    raise ValueError(f"no filter for {len(keys)} keys after {TRIES} seeds")


def _peeled(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray | None:
    """Slot values such that the three slots of each hash give its fingerprint;
    None if the hashes can't be put in an order that allows it."""
    size = (segments + 2) * segment
    at = slots(hashes, segment, segments)
    count = np.bincount(at.ravel(), minlength=size)
    held = np.zeros(size, np.int64)  # the numbers of the keys in a slot, xored
    for row in at:
        np.bitwise_xor.at(held, row, np.arange(len(hashes)))
    order, alone = [], np.flatnonzero(count == 1)
    while len(alone):
        keys, first = np.unique(held[alone], return_index=True)
        order.append((keys, alone[first]))
        for row in at[:, keys]:
            np.subtract.at(count, row, 1)
            np.bitwise_xor.at(held, row, keys)
        touched = np.unique(at[:, keys])
        alone = touched[count[touched] == 1]
    if sum(len(keys) for keys, _ in order) < len(hashes):
        return None
    table, own = np.zeros(size, np.uint16), prints(hashes)
    for keys, slot in reversed(order):
        table[slot] = 0
        table[slot] = own[keys] ^ np.bitwise_xor.reduce(table[at[:, keys]], axis=0)
    return table


def contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, whether the filter's set may hold it."""
    seed, segment, segments = np.frombuffer(filter_bytes, HEADER, 1)[0].tolist()
    table = np.frombuffer(filter_bytes, np.uint16, offset=HEADER.itemsize)
    hashes = mixed(keys, seed)
    return np.bitwise_xor.reduce(table[slots(hashes, segment, segments)], axis=0) == prints(hashes)
