"""Compact forms of sorted keys and of counts, for messages between tasks."""

from __future__ import annotations

import numpy as np
import zstandard


def distinct_sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    keys = np.sort(keys, axis=None)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts as a byte each; those of 255 and more follow in full."""
    return zstandard.compress(np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype(np.int64).tobytes(), 1)


def unpack_counts(packed: bytes, n: int) -> np.ndarray:
    packed = zstandard.decompress(packed)
    counts = np.frombuffer(packed, np.uint8, n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(packed, np.int64, offset=n) if len(packed) > n else []
    return counts


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as their steps, first all lowest bytes, then the next ones: the high ones are zero and compress away."""
    return zstandard.compress(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_keys(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Whole numbers in any order, first all lowest bytes, then the next ones: the high ones are zero and compress away."""
    return zstandard.compress(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_numbers(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view(np.int64).ravel()
