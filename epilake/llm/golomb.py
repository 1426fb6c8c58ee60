"""Golomb-Rice coding of sorted integers.

Each delta between consecutive values is divided by a power of two near the mean delta. The
remainders are written with a fixed width, followed by the quotients in unary. Uniformly distributed
values take about ``log2(range / count) + 1.5`` bits each.
"""

from __future__ import annotations

import math
import struct

import numpy as np

# Header fields: value count and remainder width in bits.
_HEADER_FORMAT = "<IB"


def encode(sorted_values: np.ndarray) -> bytes:
    """Encode non-negative integers sorted in ascending order. Duplicates are allowed."""
    deltas = np.diff(sorted_values.astype(np.int64), prepend=0)
    if not len(deltas):
        return struct.pack(_HEADER_FORMAT, 0, 0)
    width = round(math.log2(max(deltas.mean() * math.log(2), 1)))
    remainders = (deltas[:, None] >> np.arange(width) & 1).astype(np.uint8)
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return struct.pack(_HEADER_FORMAT, len(deltas), width) + np.packbits(bits).tobytes()


def decode(payload: bytes) -> np.ndarray:
    count, width = struct.unpack_from(_HEADER_FORMAT, payload)
    bits = np.unpackbits(
        np.frombuffer(payload, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
    )
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
