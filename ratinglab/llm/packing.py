"""Lossless compression of integer arrays for shuffle payloads.

Spark's shuffle codec only compresses repeated sequences, which hashes and token ids lack. Their
byte distribution is skewed, though: the high bytes of small integers take few distinct values. The
bytes are therefore split into planes by significance, and each plane is entropy-coded separately.
"""

import numpy as np
import pyarrow as pa

_CODEC = "zstd"
_N_PLANES = 8


def pack(values: np.ndarray) -> bytes:
    """Compress unsigned integers of up to 64 bits to roughly the number of bits each needs."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, _N_PLANES).T
    n_used_planes = (int(values.max(initial=0)).bit_length() + 7) // 8
    compressed = [
        pa.compress(plane.tobytes(), _CODEC, asbytes=True)
        for plane in planes[:n_used_planes]
    ]
    return b"".join(
        [len(values).to_bytes(4, "little"), bytes([n_used_planes]), *compressed]
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the integers encoded by ``pack``."""
    size = int.from_bytes(packed[:4], "little")
    n_used_planes = packed[4]
    value_bytes = np.zeros((size, _N_PLANES), np.uint8)
    if n_used_planes:
        planes = np.frombuffer(
            pa.decompress(packed[5:], n_used_planes * size, _CODEC), np.uint8
        )
        value_bytes[:, :n_used_planes] = planes.reshape(n_used_planes, size).T
    return value_bytes.view("<u8").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Delta-encode ascending 64-bit keys, or store them raw if that would not save space."""
    raw = keys.astype("<u8").tobytes()
    deltas = pack(np.diff(keys))
    return b"\1" + raw[:8] + deltas if 8 + len(deltas) < len(raw) else b"\0" + raw


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode the keys encoded by ``pack_sorted``."""
    if not packed[0]:
        return np.frombuffer(packed[1:], "<u8")
    return np.cumsum(
        np.concatenate([np.frombuffer(packed[1:9], "<u8"), unpack(packed[9:])])
    )
