"""Forward-fill many columns at once in a partition that is sorted by key and then by row order.

A row supplies the columns whose indexes are listed in its `SLOTS_COLUMN`, where -1 means no column. If that list is
null, the row supplies its non-null columns. Only one row is carried over between batches, so groups can be any size.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunwake.kernels.batches import group_start_mask

SLOTS_COLUMN = "_slots"
GROUP_START_COLUMN = "_opens"

Batches = Iterable[pa.RecordBatch]


class _FilledBatch(NamedTuple):
    """Forward-filled rows. The first ``carried`` come from the previous batch. ``known`` is indexed by [column, row]."""

    rows: pa.RecordBatch
    opens: np.ndarray
    known: np.ndarray
    carried: int

    def summaries(self, indexes: Sequence[int]) -> pa.RecordBatch:
        """Return the rows at ``indexes``, each listing every slot that its group has supplied up to that row."""
        field = self.rows.schema.field(SLOTS_COLUMN)
        slots = pa.array(
            [np.flatnonzero(self.known[:, index]).tolist() for index in indexes],
            field.type,
        )
        return self.rows.take(indexes).set_column(
            self.rows.schema.get_field_index(SLOTS_COLUMN), field, slots
        )

    def last(self) -> pa.RecordBatch:
        return self.summaries([len(self.rows) - 1])


def filled_rows(
    batches: Batches, key: Sequence[str], columns: Sequence[str]
) -> Batches:
    """Yield all rows forward-filled, replacing `SLOTS_COLUMN` with a `GROUP_START_COLUMN` flag."""
    for filled in _forward_fill_batches(batches, key, columns):
        yield filled.rows.drop_columns(SLOTS_COLUMN).append_column(
            GROUP_START_COLUMN, pa.array(filled.opens)
        ).slice(filled.carried)


def group_summaries(
    batches: Batches, key: Sequence[str], columns: Sequence[str]
) -> Batches:
    """Yield one summary row per group, equivalent to applying all of the group's rows in order."""
    filled = None
    for filled in _forward_fill_batches(batches, key, columns):
        if len(group_ends := np.flatnonzero(filled.opens[1:])):
            yield filled.summaries(group_ends)
    if filled is not None:
        yield filled.last()


def _forward_fill_batches(
    batches: Batches, key: Sequence[str], columns: Sequence[str]
) -> Iterator[_FilledBatch]:
    carryover = []
    for batch in filter(len, batches):
        filled = _forward_fill(
            pa.concat_batches([*carryover, batch]), key, columns, len(carryover)
        )
        yield filled
        carryover = [filled.last()]


def _forward_fill(
    batch: pa.RecordBatch,
    key: Sequence[str],
    columns: Sequence[str],
    carryover_count: int,
) -> _FilledBatch:
    is_group_start = group_start_mask(batch, key)
    row_indexes = np.arange(len(batch), dtype=np.int32)
    group_starts = np.maximum.accumulate(np.where(is_group_start, row_indexes, 0))
    known = np.zeros((len(columns) + 1, len(batch)), bool)
    known[
        batch[SLOTS_COLUMN].flatten().to_numpy(),
        pc.list_parent_indices(batch[SLOTS_COLUMN]).to_numpy(),
    ] = True
    has_no_slot_list = batch[SLOTS_COLUMN].is_null().to_numpy(zero_copy_only=False)
    values = dict(zip(batch.schema.names, batch.columns))
    for slot, name in enumerate(columns):
        supplied = known[slot] | has_no_slot_list & values[name].is_valid().to_numpy(
            zero_copy_only=False
        )
        source_indexes = np.maximum.accumulate(np.where(supplied, row_indexes, -1))
        known[slot] = source_indexes >= group_starts
        values[name] = values[name].take(pa.array(source_indexes, mask=~known[slot]))
    return _FilledBatch(
        pa.record_batch(list(values.values()), schema=batch.schema),
        is_group_start,
        known[:-1],
        carryover_count,
    )
