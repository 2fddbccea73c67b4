"""A small dataset that sits on every boundary. All of it, the corrupted text included, is made up for the tests."""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "sensor_records",
    "telemetry_history",
    "telemetry_latest",
    "log_files",
    "log_lines",
    "upsert_messages",
    "initial_rows",
    "read_requests",
    "format_copies",
    "signal_specs",
)

# Skewed on purpose: the first device gets about half of all rows.
DEVICE_IDS = ["busy"] * 8 + [
    None,
    "latest",
    "Busy",
    "busy ",
    "",
    "a/b=c%20'${x}\"",
    "試作",
    "NaN",
]
# Just before midnight, before the end of the training period, before 1970, and after the year 9999.
BASE_TIMESTAMPS_MS = [
    1_749_427_000_000,
    1_750_463_000_000,
    -400_000,
    300_000_000_000_000,
]
STEPS_MS = (
    [1_000] * 30
    + [100] * 8
    + [0, 0, 1, 899, 900, 2_000, 2_001, 10_000, 10_001, 30_000, 300_000, 300_001]
)
EDGE_CASE_FLOATS = [
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    0.125,
    -0.001,
    5.0,
    100.0,
    900.5,
]
EDGE_CASE_CELLS = (
    "| |\xa0|n/a|NaN|inf|Infinity|-Infinity|infinity|1e999|4e41|3.4028235e38|true|false|True| true\r|0x1F|0x1p3|12.5V"
    "|１２|2025-06-01|3.47|4.00|32767|32768|-32768|2147483648|9223372036854775808|2|-0|.5|5.|+7|1e|1e3|2e1x|1.2.3|1d"
    '|"1"|-|.|\u3000\ufeff8 |\x018|\x859|1e-60|1 2'
).split("|")
EDGE_CASE_JSON_TOKENS = 'null|true|false|"true"|"True"|"1"|""|4.0|4.5|2|-0.0|2.5e1|4e41|40000|3000000000|[1]|{"v":3}'.split(
    "|"
)
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    '[{"id":"busy"}]',
    "7",
    '"text"',
    '{"id":"bu',
    "{} x",
    "{}{}",
    "{'a':1}",
]
VOLATILE_SIGNALS = (
    "speed",
    "soc",
    "pack_voltage",
    "pack_current",
    "pack_power",
    "motor_power",
    "bps_fault",
)
START_US = 1_749_427_000_000_000


def write_empty_dataset(template_dir: Path, folder: Path) -> None:
    for name in TABLES:
        table = pq.read_table(template_dir / f"{name}.parquet")
        pq.write_table(
            table if name == "signal_specs" else table.slice(0, 0),
            folder / f"{name}.parquet",
        )


def write_edge_case_dataset(template_dir: Path, folder: Path, seed: int = 1) -> None:
    """Write every table in random row order, using the schemas and catalog of the dataset in ``template_dir``."""
    specs = (
        pq.read_table(template_dir / "signal_specs.parquet")
        .sort_by("ordinal")
        .to_pylist()
    )
    for name, rows in _DatasetBuilder(specs, random.Random(seed)).tables().items():
        random.Random(seed).shuffle(rows)
        table = pa.Table.from_pylist(
            rows, pq.read_schema(template_dir / f"{name}.parquet")
        )
        pq.write_table(table, folder / f"{name}.parquet")


class _DatasetBuilder:
    def __init__(self, specs: list[dict], rng: random.Random) -> None:
        self.specs = specs
        self.chance = rng
        self.pick = rng.choice

    def tables(self) -> dict[str, list[dict]]:
        records = self.records(1_200)
        return {
            "sensor_records": records,
            "telemetry_history": self.history(records),
            "telemetry_latest": self.latest(records),
            **self.logs(),
            "upsert_messages": self.messages(),
            "initial_rows": self.offers(),
            "read_requests": self.requests(records),
            "format_copies": self.catalog_copies(),
            "signal_specs": list(self.specs),
        }

    def happens(self, probability: float) -> bool:
        return self.chance.random() < probability

    def value(self, spec: dict) -> float | int | bool:
        low = spec["nominal_min"]
        high = spec["nominal_max"]
        if spec["data_type"] == "bool":
            return self.happens(0.3)
        value = self.pick(
            [low, high, high + 1, low - 1] + [self.chance.uniform(low, high)] * 8
        )
        return value if spec["data_type"] == "float" else int(value)

    def records(self, count: int) -> list[dict]:
        """Generate records with slowly changing signals and gaps. ``received_at`` is not monotonic in ``seq``."""
        device_states, rows = {}, []
        for index in range(count):
            device_id = self.pick(DEVICE_IDS)
            state = device_states.setdefault(
                device_id,
                {
                    "timestamp": self.pick(BASE_TIMESTAMPS_MS[:2]),
                    "lat": -0.002,
                    "lon": 0.126,
                },
            )
            self.drive(state)
            omit_signals = self.happens(0.03)
            row = {
                name: self.garbled(value)
                for name, value in state.items()
                if not omit_signals
            }
            if self.happens(0.03):
                row["lat"], row["lon"] = self.pick(
                    [(0.0, 0.0), (90.0, -180.0), (90.5, 1.0), (0.0, 0.1)]
                )
            delay_ms = self.pick(
                [0] * 8 + [60_000, 60_001, 600_000, 600_001, -600_000, -600_001]
            )
            is_plausible = (
                BASE_TIMESTAMPS_MS[0] <= state["timestamp"] < BASE_TIMESTAMPS_MS[-1]
            )
            arrival_us = (
                (state["timestamp"] + delay_ms) * 1_000 if is_plausible else START_US
            )
            row.update(
                seq=index * 7 - 50,
                device_id=device_id,
                received_at=arrival_us + self.pick([0, 0, 999]),
            )
            rows.append(
                {**row, "timestamp": None if self.happens(0.03) else state["timestamp"]}
            )
        return rows

    def drive(self, state: dict) -> None:
        position = {
            axis: state[axis] + self.pick([0, 0, 0.0001, 0.0003, -0.0003, 0.00002])
            for axis in ("lat", "lon")
        }
        lap_count = state.get("lap_count", 0) + self.pick([0] * 8 + [1, 1, 1, 2, -1])
        for spec in self.specs:
            name = spec["signal_name"].lower()
            if name not in state or self.happens(
                0.5 if name in VOLATILE_SIGNALS else 0.04
            ):
                state[name] = self.value(spec)
        now_ms = (
            self.pick(BASE_TIMESTAMPS_MS)
            if self.happens(0.015)
            else state["timestamp"] + self.pick(STEPS_MS)
        )
        device_clock_ms = now_ms + self.chance.randrange(-300, 300)
        state.update(
            position,
            timestamp=now_ms,
            lap_count=lap_count,
            tstamp_unix=device_clock_ms,
            tstamp_ms=device_clock_ms % 1_000,
        )
        state.update(
            tstamp_sc=now_ms // 1_000 % 60,
            tstamp_mn=device_clock_ms // 60_000 % 60,
            tstamp_hr=device_clock_ms // 3_600_000 % 24,
        )

    def garbled(self, value: float | int | bool) -> float | int | bool | None:
        if self.happens(0.02):
            return None
        return (
            self.pick(EDGE_CASE_FLOATS)
            if isinstance(value, float) and self.happens(0.02)
            else value
        )

    def history(self, records: list[dict]) -> list[dict]:
        rows = [
            row
            for row in records[:300] + self.records(900) + records[100:150]
            if row["timestamp"] is not None
        ]
        return [
            {
                **row,
                "id": 3 * index + 10,
                "device_id": "latest" if row["device_id"] is None else row["device_id"],
                "created_at": self.pick([None, row["received_at"]]),
                "elev": self.pick(
                    [row.get("elev")] * 30 + [None, 2.0**63, -1e30, 3.4e38]
                ),
            }
            for index, row in enumerate(rows)
        ]

    def latest(self, records: list[dict]) -> list[dict]:
        ids = ["busy", "", "試作", "parked", "Latest"]
        return [
            {**row, "id": id_, "updated_at": self.pick([None, START_US])}
            for id_, row in zip(ids, records)
        ]

    def logs(self) -> dict[str, list[dict]]:
        """Generate logs with a long file, line number gaps, duplicates, unlisted files and listed files with no lines."""
        file_contents = [
            self.log(300),
            *(self.log(self.pick([0, 1, 12])) for _ in range(24)),
            [""],
            ["", ""],
        ]
        file_contents += [
            file_contents[0],
            file_contents[0][:-1],
            file_contents[0][:1] + file_contents[0][:0:-1],
            *file_contents[3:6],
        ]
        lines = []
        for file_id, content in enumerate(file_contents, start=-2):
            line_no = self.pick([0, 0, 5])
            for text in content:
                lines.append(
                    {"file_id": file_id, "line_no": line_no, "line_text": text}
                )
                line_no += self.pick([1] * 12 + [2, 250_000])
        files = [
            {
                "file_id": file_id,
                "device_id": self.pick(DEVICE_IDS),
                "file_name": "run.csv",
                "upload_mode": self.pick(
                    ["batch", "batch", "stream", None, "Batch", "batch "]
                ),
                "uploaded_at": START_US + self.chance.randrange(10**10),
            }
            for file_id in range(-2, len(file_contents) + 2)
            if file_id not in (2, 9)
        ]
        return {"log_files": files, "log_lines": lines}

    def log(self, records: int) -> list[str]:
        header = [
            "timestamp",
            "speed",
            "soc",
            "lat",
            "eco",
            "fan_speed",
            "lap_count",
            "tstamp_unix",
            "mainIO_temp",
        ]
        header = [name for name in header if records > 100 or self.happens(0.9)]
        header += self.chance.sample(
            ["", "", "crew_note", " SPEED\u3000", "Ünknown", "zeta", "🔋"],
            self.pick([0, 3]),
        )
        self.chance.shuffle(header)
        line_ending = self.pick(["", "\r"])
        lines = [self.pick(["", "\ufeff"]) + ",".join(header) + line_ending]
        for index in range(records):
            defaults = {
                "timestamp": str(BASE_TIMESTAMPS_MS[0] + 1_000 * index),
                "eco": self.pick("01"),
                "speed": f"{index / 8}",
            }
            cells = [
                (
                    self.pick(EDGE_CASE_CELLS)
                    if self.happens(0.12)
                    else defaults.get(name, str(index))
                )
                for name in header
            ]
            cells = self.pick([cells] * 12 + [cells[:4], [*cells, "9"], [], header])
            lines.append(",".join(cells) + line_ending)
        return lines

    def messages(self) -> list[dict]:
        field_names = [
            "timestamp",
            "speed",
            "SPEED",
            "soc",
            "eco",
            "fan_speed",
            "lap_count",
        ]
        field_names += ["updated_at", " soc", "nöte", ""]
        rows = []
        for seq in range(300):
            members = [
                f"{json.dumps(name)}: {self.pick(EDGE_CASE_JSON_TOKENS) if self.happens(0.25) else self.pick([0, 1, seq])}"
                for name in self.chance.choices(field_names, k=self.pick([0, 2, 4]))
            ]
            for name in self.pick([[], ["id"], ["id"], ["id"], ["id", "ID"]]):
                members.append(
                    f'"{name}":{json.dumps(self.pick([*DEVICE_IDS, 7, f"car{seq // 4}", f"car{seq}"]))}'
                )
            body = (
                self.pick(MALFORMED_BODIES)
                if self.happens(0.12)
                else f" {{{','.join(members)}}}\n"
            )
            row = {
                "seq": seq * 3,
                "received_at": START_US + self.chance.randrange(10**9),
                "body": body,
            }
            rows += [row] * self.pick([1, 1, 1, 3])
        return rows

    def offers(self) -> list[dict]:
        return [
            {
                "seq": seq,
                "id": self.pick(DEVICE_IDS),
                "timestamp": self.pick([0, None]),
                "soc": self.pick([None, seq / 2]),
            }
            for seq in range(60)
        ]

    def requests(self, records: list[dict]) -> list[dict]:
        def pick_time_bound() -> int | None:
            row = self.pick(records)
            nearby_ms = self.pick(
                [row["timestamp"] or 0, row["received_at"] // 1_000]
            ) + self.pick([-1, 0, 0, 1])
            return self.pick(
                [nearby_ms] * 10 + [None, nearby_ms >> 16 << 16, -(2**63), 2**63 - 1]
            )

        device_ids = [*DEVICE_IDS, "unknown"]
        return [
            {
                "request_id": request_id,
                "device_id": self.pick(device_ids),
                "start_ms": pick_time_bound(),
                "end_ms": pick_time_bound(),
            }
            for request_id in range(400)
        ]

    def catalog_copies(self) -> list[dict]:
        fields = (
            "num_bytes",
            "data_type",
            "unit",
            "nominal_min",
            "nominal_max",
            "group_label",
        )
        valid_entries = [
            (spec["signal_name"], [spec[field] for field in fields])
            for spec in self.specs
        ]
        edge_case_items = [
            None,
            True,
            "4",
            4.0,
            4.5,
            3e9,
            "",
            "a;b;c",
            " a ; ",
            "~",
            'q"\\',
            [1],
            {"a": 1},
        ]
        bodies = [
            *MALFORMED_BODIES,
            "{}",
            json.dumps(dict(reversed(valid_entries)), indent=1),
        ]
        for _ in range(6):
            entries = []
            for name, entry in self.chance.choices(valid_entries, k=120):
                mutated_entry = [
                    self.pick(edge_case_items) if self.happens(0.1) else item
                    for item in entry
                ]
                value = self.pick(
                    [mutated_entry] * 12
                    + [entry[:5], [*entry, 1], None, 7, json.dumps(entry), {}]
                )
                entries.append(
                    f"{json.dumps(self.pick([name] * 9 + [name.upper(), 'räder']))}: {json.dumps(value)}"
                )
            bodies.append(f"{{{', '.join(entries)}}}")
        return [
            {"copy_id": copy_id, "holder": "app", "body": body}
            for copy_id, body in enumerate(bodies)
        ]
