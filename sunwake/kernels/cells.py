"""Vectorized parsing of a batch of log lines into a numeric matrix with one row per line and one column per slot."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunwake.kernels.filling import SLOTS_COLUMN

# Builds extra output columns from the parsed numbers, a mask of those supplied by valid records,
# and the bit width of each slot's type.
OutputFormatter = Callable[[np.ndarray, np.ndarray, np.ndarray], dict[str, pa.Array]]

SUPPLIED_COLUMN = "_supplied"

_MAX_TABLE_CELLS = 2**19
_DTYPES_BY_BITS = {0: np.float32, 1: np.bool_, 16: np.int16, 32: np.int32, 64: np.int64}


def parsed_lines(
    batches: Iterable[pa.RecordBatch],
    pattern: str,
    bits: Sequence[int],
    required: Sequence[bool],
    form: OutputFormatter | None,
) -> Iterator[pa.RecordBatch]:
    """Parse log lines, adding the ``numbers`` and ``bad_cells`` columns.

    If ``form`` is given, valid records get the columns it returns instead of ``numbers``.
    """
    bits = np.array(bits, int)
    required = np.array(required, bool)
    chunk_size = _MAX_TABLE_CELLS // (len(bits) + 1) + 1
    for lines in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        is_record = ~lines["is_header"].fill_null(False).to_numpy(zero_copy_only=False)
        numbers, supplied = _numbers(lines, is_record, pattern, bits)
        has_value = supplied & ~np.isinf(numbers)
        bad_cells = np.count_nonzero(
            has_value & ~_fits_type(numbers, bits) | required & ~has_value, axis=1
        )
        is_valid = is_record & (bad_cells == 0)
        is_invalid = is_record & (bad_cells > 0)
        emit_numbers = is_invalid if form else is_record
        values = pa.array(
            numbers[emit_numbers].ravel(), mask=~supplied[emit_numbers].ravel()
        )
        columns = dict(zip(lines.schema.names, lines.columns)) | {
            "line_text": _mask_values(lines["line_text"], ~is_valid),
            "layout": _mask_values(lines["layout"], is_invalid),
            "numbers": _build_list_array(
                values, emit_numbers * len(bits), emit_numbers
            ),
            "bad_cells": pa.array(bad_cells, pa.int32(), mask=~is_record),
        }
        yield pa.record_batch(
            columns
            | (form(numbers, supplied & is_valid[:, None], bits) if form else {})
        )


def as_lists(
    numbers: np.ndarray, supplied: np.ndarray, _: np.ndarray
) -> dict[str, pa.Array]:
    """Return each record's supplied slot indexes in `SLOTS_COLUMN` and their values in `SUPPLIED_COLUMN`."""
    sizes = supplied.sum(axis=1)
    all_rows = np.ones(len(supplied), bool)
    return {
        SLOTS_COLUMN: _build_list_array(
            pa.array(supplied.nonzero()[1], pa.int32()), sizes, all_rows
        ),
        SUPPLIED_COLUMN: _build_list_array(
            pa.array(numbers[supplied]), sizes, all_rows
        ),
    }


def value_column(slot: int) -> str:
    return f"_value{slot}"


def as_columns(
    numbers: np.ndarray, supplied: np.ndarray, bits: np.ndarray
) -> dict[str, pa.Array]:
    """Return a typed `value_column` per slot. `SLOTS_COLUMN` is only set for records that supply an explicit null."""
    has_value = supplied & np.isfinite(numbers)
    has_explicit_null = (supplied != has_value).any(axis=1)
    slot_mask = supplied & has_explicit_null[:, None]
    columns = {
        SLOTS_COLUMN: _build_list_array(
            pa.array(slot_mask.nonzero()[1], pa.int32()),
            slot_mask.sum(axis=1),
            has_explicit_null,
        )
    }
    values = np.where(has_value, numbers, 0).T.copy()
    is_null = ~has_value.T.copy()
    for slot, width in enumerate(bits):
        columns[value_column(slot)] = pa.array(
            values[slot].astype(_DTYPES_BY_BITS[width]), mask=is_null[slot]
        )
    return columns


def _numbers(
    lines: pa.RecordBatch, is_record: np.ndarray, pattern: str, bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parsed number for each selected cell (NaN if none) and a mask of cells that exist and are not blank."""
    cells = pc.split_pattern(lines["line_text"].fill_null(""), ",")
    offsets = cells.offsets.to_numpy()
    positions = (
        lines["layout"]
        .field("places")
        .flatten()
        .fill_null(-1)
        .to_numpy()
        .reshape(len(lines), -1)[:, : len(bits)]
    )
    is_present = (
        is_record[:, None] & (positions >= 0) & (positions < np.diff(offsets)[:, None])
    )
    texts = cells.values.take(
        (offsets[:-1, None] + positions)[is_present]
    ).dictionary_encode()
    codes = np.full(positions.shape, len(texts.dictionary))
    codes[is_present] = texts.indices.to_numpy()
    matches = pc.extract_regex(
        pa.concat_arrays([texts.dictionary, pa.array([""], texts.dictionary.type)]),
        pattern,
    )
    prefix, word = matches.flatten()
    has_number = (
        pc.not_equal(prefix, "").fill_null(False).to_numpy(zero_copy_only=False)
    )
    numeric_values = (
        pc.ascii_ltrim(_mask_values(prefix, has_number), "+")
        .cast(pa.float64())
        .fill_null(np.nan)
        .to_numpy()
    )
    bool_values = (
        pc.index_in(word, pa.array(["false", "true"])).fill_null(-1).to_numpy()
    )
    is_non_blank = (
        has_number
        | (bool_values >= 0)
        | matches.is_null().to_numpy(zero_copy_only=False)
    )
    value_lookup = np.concatenate(
        [numeric_values, np.where(bool_values >= 0, bool_values, numeric_values)]
    )
    return value_lookup[codes + (bits == 1) * len(numeric_values)], is_non_blank[codes]


def _fits_type(numbers: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Return a mask of the numbers that can be stored in their slot's type."""
    bound = 2.0 ** (bits - 1)
    low = np.where(bits == 1, 0, -bound)
    high = np.where(bits == 1, 2, bound)
    with np.errstate(over="ignore"):
        fits_float = np.isfinite(numbers.astype(np.float32))
    return fits_float & (
        (bits == 0)
        | (numbers == np.rint(numbers)) & (numbers >= low) & (numbers < high)
    )


def _mask_values(values: pa.Array, keep_mask: np.ndarray) -> pa.Array:
    return values.take(pa.array(np.arange(len(values)), mask=~keep_mask))


def _build_list_array(
    values: pa.Array, sizes: np.ndarray, has_list: np.ndarray
) -> pa.Array:
    offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~has_list))
