"""Deadband filtering: keep a value only if it differs from the last kept value by more than the band.

The next value kept after a given one does not depend on earlier values. These successor links are therefore computed
for all values at once and then traversed by pointer jumping, so no step loops over rows.
"""

from collections.abc import Iterable, Iterator, Mapping
from math import inf

import numpy as np
import pyarrow as pa

from sunwake.kernels.batches import groups

SLICE_KEY = ["device_id", "part"]
OUTCOME_SCHEMA = "device_id string, slot bigint, part bigint, triggers array<double>, exits array<double>"
ENTRY_SCHEMA = "device_id string, slot bigint, part bigint, entry double"


def find_next_kept(
    values: np.ndarray, references: np.ndarray, starts: np.ndarray, band: float
) -> np.ndarray:
    """For each reference value, return the first index at or after its start whose value is more than ``band`` away.

    The index is ``len(values)`` if there is no such value.
    """
    lows = highs = np.append(values, inf)
    sparse_table = [(lows, highs)]
    indexes = starts.copy()
    with np.errstate(invalid="ignore"):
        # Build a sparse table of min/max over windows of 1, 2, 4... values until no window can fit in the deadband.
        while (highs - lows <= 2.001 * band).any():
            width = 2 ** (len(sparse_table) - 1)
            lows, highs = np.minimum(lows, np.roll(lows, -width)), np.maximum(
                highs, np.roll(highs, -width)
            )
            sparse_table.append((lows, highs))
        for level, (lows, highs) in reversed(list(enumerate(sparse_table[:-1]))):
            indexes += (
                (highs[indexes] - references <= band)
                & (references - lows[indexes] <= band)
            ) << level
    return indexes


def mark_kept(
    batches: Iterable[pa.RecordBatch], bands: Mapping[str, float]
) -> Iterator[pa.RecordBatch]:
    """Replace the values that the deadband filter drops with null.

    On the first row of each slice, ``entry_<signal>`` holds the last value kept before the slice, or infinity if none.
    """
    last_kept = dict.fromkeys(bands, inf)
    for batch in filter(len, batches):
        filtered = batch.select(["id", "device_id", "timestamp"])
        for signal, band in bands.items():
            values, entries = (
                batch[name].to_numpy(False, writable=True)
                for name in (signal, f"entry_{signal}")
            )
            entries[0] = last_kept[signal] if np.isnan(entries[0]) else entries[0]
            valid_rows = np.flatnonzero(~np.isnan(values))
            entry_rows = np.flatnonzero(~np.isnan(entries))
            starts = np.searchsorted(valid_rows, entry_rows)
            kept_rows = valid_rows[
                _trace_kept_indexes(
                    values[valid_rows].astype(np.float64),
                    entries[entry_rows],
                    starts,
                    band,
                )
            ]
            last_kept[signal] = float(
                values[kept_rows.max()]
                if (kept_rows >= entry_rows[-1]).any()
                else entries[entry_rows[-1]]
            )
            filtered = filtered.append_column(
                signal,
                pa.array(
                    values, mask=np.bincount(kept_rows, minlength=len(batch)) == 0
                ),
            )
        yield filtered


def _trace_kept_indexes(
    values: np.ndarray, entries: np.ndarray, starts: np.ndarray, band: float
) -> np.ndarray:
    """Return the indexes kept across consecutive slices, given each slice's start index and entry value."""
    count = len(values)
    ends = np.append(starts[1:], len(values))
    successors = find_next_kept(
        values,
        np.append(values, entries),
        np.append(np.arange(count) + 1, starts),
        band,
    )
    successors[successors >= np.append(np.repeat(ends, ends - starts), ends)] = count
    kept_indexes = successors[count:][successors[count:] < count]
    jumps = np.append(successors[:count], count)
    while len(next_indexes := jumps[kept_indexes][jumps[kept_indexes] < count]):
        kept_indexes = np.append(kept_indexes, next_indexes)
        jumps = jumps[jumps]
    return kept_indexes


class SliceOutcomes:
    """Maps every possible entry value of a slice to the last kept value at the end of that slice.

    The first value kept in a slice is always a new running minimum or maximum, and no further candidates arise once
    the slice's range exceeds two bands. ``triggers`` holds these candidates, and ``exits`` holds the last kept value
    that results when the corresponding trigger is kept first.
    """

    def __init__(self, band: float) -> None:
        self.band = band
        self.triggers = self.exits = np.zeros(0)
        self._low, self._high = inf, -inf

    def feed(self, values: np.ndarray) -> None:
        lows = np.minimum.accumulate(np.append(self._low, values))
        highs = np.maximum.accumulate(np.append(self._high, values))
        is_trigger = ((values < lows[:-1]) | (values > highs[:-1])) & (
            highs - lows <= 2.001 * self.band
        )[:-1]
        count = len(values)
        references = np.append(values, self.exits)
        indexes = np.arange(len(references))
        jumps = find_next_kept(
            values, references, np.where(indexes < count, indexes + 1, 0), self.band
        )
        jumps = np.where(jumps < count, jumps, indexes)
        while (jumps != jumps[jumps]).any():
            jumps = jumps[jumps]
        self.triggers = np.append(self.triggers, values[is_trigger])
        self.exits = references[np.append(jumps[count:], jumps[:count][is_trigger])]
        self._low, self._high = lows[-1], highs[-1]


def slice_outcomes(
    batches: Iterable[pa.RecordBatch], bands: Mapping[str, float]
) -> Iterator[pa.RecordBatch]:
    """Compute the `SliceOutcomes` for each slice and signal."""
    double_list_type = pa.list_(pa.float64())
    for (device_id, part), slice_batches in groups(batches, SLICE_KEY):
        outcomes = [SliceOutcomes(band) for band in bands.values()]
        for batch in slice_batches:
            for signal, outcome in zip(bands, outcomes):
                outcome.feed(batch[signal].drop_null().to_numpy().astype(np.float64))
        yield pa.record_batch(
            {
                "device_id": [device_id] * len(bands),
                "slot": list(range(len(bands))),
                "part": [part] * len(bands),
                "triggers": pa.array(
                    [outcome.triggers for outcome in outcomes], double_list_type
                ),
                "exits": pa.array(
                    [outcome.exits for outcome in outcomes], double_list_type
                ),
            }
        )


def slice_entries(
    batches: Iterable[pa.RecordBatch], bands: Mapping[str, float]
) -> Iterator[pa.RecordBatch]:
    """Compute each slice's entry value by scanning the outcomes of each device and signal in order."""
    for (device_id, slot), group_batches in groups(batches, ["device_id", "slot"]):
        band = list(bands.values())[slot]
        last_kept, entries = inf, []
        for outcome in (row for batch in group_batches for row in batch.to_pylist()):
            entries.append(
                {
                    "device_id": device_id,
                    "slot": slot,
                    "part": outcome["part"],
                    "entry": last_kept,
                }
            )
            transitions = zip(outcome["triggers"], outcome["exits"])
            last_kept = next(
                (
                    exit_value
                    for trigger, exit_value in transitions
                    if abs(trigger - last_kept) > band
                ),
                last_kept,
            )
        yield pa.RecordBatch.from_pylist(entries)
