"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode 32-bit integers in 1-4 bytes, with lengths stored separately.

Each control byte holds the byte lengths (minus one) of four integers, two bits each, least significant bits first.
The data stream holds their significant bytes in little-endian order. One table lookup per control byte gives the
positions of its data bytes.
"""

import numpy as np
import pyarrow as pa

from sunwake.llm.kernels.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

_WIDTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_GROUP_BYTES = _WIDTHS.sum(axis=1)
_SIGNIFICANT_BYTE_MASK = (np.arange(4) < _WIDTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each row as control and data bytes. Rows are zero-padded to a multiple of four values."""
    lengths = np.diff(offsets)
    padded = np.insert(
        values.astype("<u4", copy=False), np.repeat(offsets[1:], -lengths % 4), 0
    )
    length_codes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    )
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    data = padded.view(np.uint8).take(_significant_byte_indices(control))
    group_offsets = lengths_to_offsets((lengths + 3) // 4)
    return to_binary(control, group_offsets), to_binary(
        data, lengths_to_offsets(_GROUP_BYTES.take(control))[group_offsets]
    )


def decode(control: pa.Array, data: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Decode all rows into a single flat array of integers."""
    (control_bytes, group_offsets), (data_bytes, _) = from_binary(control), from_binary(
        data
    )
    byte_indices = _significant_byte_indices(control_bytes)
    if len(byte_indices) != len(data_bytes) or not np.array_equal(
        np.diff(group_offsets), (lengths + 3) // 4
    ):
        raise ValueError("the control bytes do not match the data")
    padded = np.zeros(16 * len(control_bytes), np.uint8)
    padded[byte_indices] = data_bytes
    return np.delete(
        padded.view("<u4"),
        concat_ranges(4 * group_offsets[:-1] + lengths, -lengths % 4),
    )


def _significant_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_SIGNIFICANT_BYTE_MASK.take(control, axis=0))
