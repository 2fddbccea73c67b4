"""Writing files from a task into a folder that every executor has mounted."""

import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa

from sunwake.kernels.batches import groups


def write_pieces(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write each ``piece`` to its ``file``, in a partition that is sorted by file, and count the ``files``.

    A file gets its name only when it is whole, so readers never see half of one and a repeated task does no harm.
    """
    pending = Path(folder, f"_pending-{uuid.uuid4().hex}")
    count = 0
    for (name,), parts in groups(batches, ["file"]):
        with pending.open("xb") as file:
            for part in parts:
                file.write(b"".join(part["piece"].to_pylist()))
        pending.replace(pending.with_name(name))
        count += 1
    yield pa.record_batch({"files": [count]})
