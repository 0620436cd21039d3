"""Builders for small test input tables, and pure Python encoders for the message formats."""

import json
import math
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_BOOLEAN = pa.bool_()
_TIME = pa.timestamp("us", tz="UTC")

COLUMNS = {
    "truck_statuses": {
        "seq": _LONG,
        "ts": _TIME,
        "truck_id": _TEXT,
        "mileage": _DOUBLE,
        "available": _BOOLEAN,
        "location": pa.struct({"city": _TEXT, "country": _TEXT}),
    },
    "logistic_tasks": {"seq": _LONG, "ts": _TIME, "task_id": _TEXT, "city": _TEXT},
    "location_messages": {"seq": _LONG, "ts": _TIME, "payload": _TEXT},
    "supply_counts": {
        "seq": _LONG,
        "ts": _TIME,
        "fleet_size": _INT,
        "city": _TEXT,
        "country": _TEXT,
    },
    "demand_counts": {"seq": _LONG, "ts": _TIME, "required_fleet": _INT, "city": _TEXT},
    "truck_readings": {
        "reading_id": _LONG,
        "read_at": _TIME,
        "truck_id": _TEXT,
        "raw_mileage": _DOUBLE,
        "available": _BOOLEAN,
        "city": _TEXT,
        "latitude": _DOUBLE,
        "longitude": _DOUBLE,
    },
    "topic_log": {
        "log_offset": _LONG,
        "topic": _TEXT,
        "log_partition": _INT,
        "ts": _TIME,
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "headers": pa.list_(pa.struct({"key": _TEXT, "value": pa.binary()})),
    },
    "send_receipts": {
        "send_id": _LONG,
        "producer": _TEXT,
        "topic": _TEXT,
        "sent_at": _TIME,
        "answered_at": _TIME,
        "log_partition": _INT,
        "log_offset": _LONG,
        "error_text": _TEXT,
    },
    "cities": {
        "city": _TEXT,
        "country": _TEXT,
        "number_of_citizens": _INT,
        "description": _TEXT,
        "special_laws": _BOOLEAN,
        "latitude": _DOUBLE,
        "longitude": _DOUBLE,
    },
    "status_log": {
        "log_offset": _LONG,
        "log_partition": _INT,
        "ts": _TIME,
        "msg_value": pa.binary(),
    },
    "schema_registry": {
        "schema_id": _LONG,
        "subject": _TEXT,
        "version": _INT,
        "schema_text": _TEXT,
    },
    "feed_deliveries": {
        "delivery_no": _LONG,
        "delivered_at": _TIME,
        "status_seq": _LONG,
        "task_seq": _LONG,
        "position_seq": _LONG,
    },
}


class Tables:
    """A directory of initially empty Parquet tables. Each :meth:`add` call appends one file to a table."""

    def __init__(self, data_dir: Path) -> None:
        self.dir = str(data_dir)
        self.rows: dict[str, list[dict]] = {name: [] for name in COLUMNS}
        self._files = 0
        for name in COLUMNS:
            Path(self.path(name)).mkdir(parents=True)
            self.add(name, [])

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}.parquet"

    def paths(self, *names: str) -> list[str]:
        return [self.path(name) for name in names]

    def add(self, name: str, rows: Iterable[dict]) -> None:
        """Append rows. Missing columns are null, except ``seq``, which auto-increments. Timestamps are in epoch ms."""
        rows = [
            {"seq": seq, **row} for seq, row in enumerate(rows, len(self.rows[name]))
        ]
        self.rows[name] += rows
        columns = {}
        for column, dtype in COLUMNS[name].items():
            values = [row.get(column) for row in rows]
            if dtype == _TIME:
                values = [None if ms is None else round(ms * 1000) for ms in values]
            columns[column] = pa.array(values, dtype)
        self._files += 1
        temp_path = Path(self.path(name), "_draft")
        pq.write_table(pa.table(columns), temp_path)
        temp_path.rename(temp_path.with_name(f"part-{self._files}.parquet"))

    def deliveries(
        self, source: "Tables", names: Iterable[str], n_batches: int
    ) -> Iterator[int]:
        """Append ``source`` rows in ``n_batches`` batches ordered by ``seq``, yielding the batch index after each."""
        for batch_index in range(n_batches):
            for name in names:
                rows = sorted(source.rows[name], key=lambda row: row["seq"])
                self.add(
                    name,
                    rows[
                        len(rows)
                        * batch_index
                        // n_batches : len(rows)
                        * (batch_index + 1)
                        // n_batches
                    ],
                )
            yield batch_index


def status(
    ts, city="A", available=True, truck_id="truck", country="X", mileage=15000.0
) -> dict:
    location = {"city": city, "country": country}
    return {
        "ts": ts,
        "truck_id": truck_id,
        "mileage": mileage,
        "available": available,
        "location": location,
    }


def task(ts, city="A", task_id="task") -> dict:
    return {"ts": ts, "task_id": task_id, "city": city}


def supply(ts, city, fleet_size, country="X") -> dict:
    return {"ts": ts, "city": city, "fleet_size": fleet_size, "country": country}


def demand(ts, city, required_fleet) -> dict:
    return {"ts": ts, "city": city, "required_fleet": required_fleet}


def position(ts, truck_id, location) -> dict:
    return {
        "ts": ts,
        "payload": json.dumps({"truckId": truck_id, "location": location}),
    }


def city(name, latitude=None, longitude=None, country="X") -> dict:
    return {
        "city": name,
        "country": country,
        "latitude": latitude,
        "longitude": longitude,
    }


def avro_bytes(value: str | bool | int | float) -> bytes:
    if isinstance(value, str):
        return avro_bytes(len(value.encode())) + value.encode()
    if isinstance(value, bool):
        return bytes([value])
    if isinstance(value, float):
        return struct.pack("<d", value)
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = b""
    while zigzag >= 128:
        zigzag, encoded = zigzag // 128, encoded + bytes([128 + zigzag % 128])
    return encoded + bytes([zigzag])


def frame(schema_id: int, *fields: str | bool | int | float) -> bytes:
    return struct.pack(">BI", 0, schema_id) + b"".join(map(avro_bytes, fields))


def record(
    topic: str, partition: int, offset: int, ts: float | None, city: str = "A"
) -> dict:
    """Build a valid record for the status or task topic."""
    value = (
        frame(100001, "t", 1.0, True, city, "X")
        if topic == "trucks_status"
        else frame(100002, "t", city)
    )
    return {
        "topic": topic,
        "log_partition": partition,
        "log_offset": offset,
        "ts": ts,
        "msg_value": value,
    }


def great_circle_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    def to_unit_vector(latitude: float, longitude: float) -> list[float]:
        latitude = math.radians(latitude)
        longitude = math.radians(longitude)
        return [
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        ]

    return (
        2
        * 6371
        * math.asin(min(1.0, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )
