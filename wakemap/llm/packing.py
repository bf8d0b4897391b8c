"""Serialize named NumPy arrays into one compressed value, so a Spark row can hold many thousands of small entries."""

import json
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

Arrays = Mapping[str, np.ndarray]


def pack(arrays: Arrays) -> bytes:
    """Serialize arrays, delta-encoding ascending integers and splitting all values into byte planes to compress well."""
    layout, planes = [], []
    for name, values in arrays.items():
        bits = np.ascontiguousarray(values).view(f"u{values.itemsize}")
        base = None
        if values.itemsize > 1 and len(bits) > 1 and (bits[1:] >= bits[:-1]).all():
            bits, base = bits[1:] - bits[:-1], int(bits[0])
        width = (int(bits.max(initial=0)).bit_length() + 7) // 8
        byte_view = bits.view(np.uint8)
        planes += [byte_view[plane :: values.itemsize] for plane in range(width)]
        layout.append((name, values.dtype.str, len(bits), width, base))
    body = np.concatenate([np.zeros(0, np.uint8), *planes])
    return json.dumps(layout).encode() + b"\n" + pa.compress(body, "zstd", asbytes=True)


def unpack(packed: bytes) -> dict[str, np.ndarray]:
    header, _, compressed = packed.partition(b"\n")
    layout = json.loads(header)
    size = sum(length * width for _, _, length, width, _ in layout)
    body = np.frombuffer(pa.decompress(compressed, size, "zstd"), np.uint8)
    offset = 0
    arrays = {}
    for name, dtype, length, width, base in layout:
        values = arrays[name] = np.zeros(length + (base is not None), dtype)
        byte_view = values[len(values) - length :].view(np.uint8)
        for plane in range(width):
            byte_view[plane :: values.itemsize] = body[offset : offset + length]
            offset += length
        if base is not None:
            bits = values.view(f"u{values.itemsize}")
            bits[0] = base
            np.cumsum(bits, out=bits)
    return arrays
