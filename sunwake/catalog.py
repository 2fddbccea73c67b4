"""The signal catalog: the one source of signal names, types, units and nominal ranges."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
)

from sunwake.functions.sql import quoted

# The stored type of each firmware type. Wide unsigned types keep their width, so their top half overflows.
STORED_TYPES = {
    "float": FloatType(),
    "bool": BooleanType(),
    "uint8": ShortType(),
    "uint16": ShortType(),
    "int32": IntegerType(),
    "uint32": IntegerType(),
    "uint64": LongType(),
}

# The items of a catalog entry, in the order in which a catalog document lists them.
ENTRY_FIELDS = (
    "num_bytes",
    "data_type",
    "unit",
    "nominal_min",
    "nominal_max",
    "group_label",
)

# Words in a flag's name that make it healthy when false, and healthy when true.
FAULT_KEYWORDS = ("fault", "failsafe")
LIVENESS_KEYWORDS = ("heartbeat", "enabled", "contactor")

# The columns that a published change has before its state row, and their types.
CHANGE_COLUMNS = {
    "writer": StringType(),
    "write_no": LongType(),
    "seq": LongType(),
    "file_id": LongType(),
    "line_no": LongType(),
    "change_type": StringType(),
}

# The columns that records, the latest state, its changes and history have besides their signals.
METADATA_COLUMNS = frozenset(
    {
        "id",
        "device_id",
        "timestamp",
        "received_at",
        "created_at",
        "updated_at",
        "_present",
        *CHANGE_COLUMNS,
    }
)

MAX_SIGNALS = 10_000


@dataclass(frozen=True)
class Signal:
    """One catalog entry. Its nominal range describes normal operation and is never a constraint."""

    name: str
    num_bytes: int
    data_type: str
    unit: str
    nominal_min: float
    nominal_max: float
    group_label: str

    def __post_init__(self) -> None:
        if self.data_type not in STORED_TYPES:
            raise ValueError(
                f"signal {self.name!r} is malformed or of unknown type {self.data_type!r}"
            )
        if (
            not re.fullmatch(r"[a-z][a-z0-9_]*", self.column)
            or self.column in METADATA_COLUMNS
        ):
            raise ValueError(f"{self.name!r} cannot be the name of a signal's column")

    @property
    def column(self) -> str:
        """The signal's column in stored tables. Reports and exports use ``name``."""
        return self.name.lower()

    @property
    def sql(self) -> str:
        return quoted(self.column)

    @property
    def stored_type(self) -> DataType:
        return STORED_TYPES[self.data_type]

    @property
    def field(self) -> StructField:
        return StructField(self.column, self.stored_type)

    @property
    def is_flag(self) -> bool:
        return self.data_type == "bool"

    @property
    def is_analogue(self) -> bool:
        return self.data_type == "float"

    @property
    def is_fault(self) -> bool:
        return self.is_flag and any(word in self.column for word in FAULT_KEYWORDS)

    @property
    def has_range(self) -> bool:
        """False for numbers with the placeholder range 0 to 0. On a flag that range means "normally off"."""
        return self.is_flag or (self.nominal_min, self.nominal_max) != (0, 0)

    @property
    def nominal_span(self) -> float:
        return float(self.nominal_max - self.nominal_min)

    @property
    def healthy_default(self) -> bool | float:
        """What the signal shows on a car at rest with nothing wrong."""
        if not self.is_flag:
            return float(self.nominal_min)
        if self.is_fault:
            return False
        return (
            any(word in self.column for word in LIVENESS_KEYWORDS)
            or self.nominal_min != 0
        )


class CatalogChanges(NamedTuple):
    """The columns that a newer catalog adds, no longer has, and stores with another type."""

    added: list[str]
    retired: list[str]
    retyped: list[str]


class Catalog:
    """The signals in their catalog order. Lookups ignore case."""

    def __init__(self, signals: Iterable[Signal]) -> None:
        self.signals = tuple(signals)
        if not 0 < len(self.signals) <= MAX_SIGNALS:
            raise ValueError(f"a catalog must have from 1 to {MAX_SIGNALS} signals")
        repeated = [
            column
            for column, uses in Counter(s.column for s in self.signals).items()
            if uses > 1
        ]
        if repeated:
            raise ValueError(
                f"signals named more than once, ignoring case: {', '.join(repeated)}"
            )
        self._by_column = {signal.column: signal for signal in self.signals}

    @classmethod
    def from_specs(cls, specs: DataFrame) -> "Catalog":
        """Fetch a table with ``signal_name``, ``ordinal`` and the `ENTRY_FIELDS`.

        Each signal becomes a column, so the catalog is needed while plans are built and has a size limit.
        """
        rows = (
            specs.orderBy("ordinal")
            .select("signal_name", *ENTRY_FIELDS)
            .take(MAX_SIGNALS + 1)
        )
        return cls(Signal(*row) for row in rows)

    def __iter__(self) -> Iterator[Signal]:
        return iter(self.signals)

    def __len__(self) -> int:
        return len(self.signals)

    def pick(self, names: Iterable[str]) -> list[Signal]:
        """The signals with these names, all of which must be in the catalog."""
        names = list(names)
        unknown = [name for name in names if name.lower() not in self._by_column]
        if unknown:
            raise ValueError(f"not in the catalog: {', '.join(unknown)}")
        return [self._by_column[name.lower()] for name in names]

    def changes_to(self, newer: "Catalog") -> CatalogChanges:
        old, new = self._by_column, newer._by_column
        return CatalogChanges(
            added=[column for column in new if column not in old],
            retired=[column for column in old if column not in new],
            retyped=[
                column
                for column in new
                if column in old and old[column].stored_type != new[column].stored_type
            ],
        )

    @property
    def fields(self) -> list[StructField]:
        return [signal.field for signal in self]

    @property
    def analogue(self) -> list[Signal]:
        return [signal for signal in self if signal.is_analogue]

    @property
    def flags(self) -> list[Signal]:
        return [signal for signal in self if signal.is_flag]

    @property
    def faults(self) -> list[Signal]:
        return [signal for signal in self if signal.is_fault]
