"""Small tables of edge cases. All data is synthetic, including the corrupted text and bytes.

Timestamps span the Unix epoch and fall on window boundaries, a third of the rows are skewed to one truck and one city,
every nullable column contains nulls, messages are duplicated, and each table's files overlap in arrival order.
"""

import random
from datetime import datetime, timedelta

from tests.tables import Tables, city, demand, frame, position, status, supply, task

_START_MS, _SPAN_MS = -300_000, 900_000
_NAN = float("nan")

_CITY_DIRECTORY = [
    city("ALDER", 10.0, -0.05),
    city("BIRCH", 10.02, 0.07),
    city("CEDAR", 10.13, 0.01, "Y"),
    city("ÖLBAUM", 10.11, 0.16, "Y"),
    city("EAST", -20.0, 179.97, "Z"),
    city("WEST", -20.01, -179.93, "Z"),
    city("POLE", 89.99, 12.0, "Z"),
    city("NOWHERE"),
    city("OFF_THE_MAP", 95.0, 0.0),
]
_CITIES = ["ALDER"] * 8 + ["BIRCH", "CEDAR", "ÖLBAUM", "EAST", "WEST"] * 2
_CITIES += ["NOWHERE", "alder", "BIRCH ", "O\u0308LBAUM", "", 'say "hi"', "L" * 300]
_TRUCKS = ["flood"] * 5 + [
    "a",
    "b",
    "c",
    "d",
    "A",
    "",
    "null",
    "é",
    "\U0001f69a",
    "\uffff",
    "t" * 200,
]
_ROUTE = [
    "10,-0.05",
    "10.01,-0.01",
    "10.01,-0",
    "10.02,0.01",
    "10.02,0.07",
    "10.29,0.3",
    "-20,180",
    "-20,-180",
    "90,0",
]
_BAD_LOCATIONS = ["1,5,2,5", "NaN,NaN", "1, 2", "1,2\n", "1.,2", "90.01,0", "0,-181"]
_PAYLOADS = [
    None,
    "",
    "null",
    '{"truckId": "a", "location": "1,2"',
    '{"truckId": "a", "location": "1,2"} trailing',
    '[{"truckId": "a", "location": "1,2"}]',
    "{'truckId': 'a', 'location': '1,2'}",
    '{"truckId": 7, "location": "1,2"}',
    '{"truckid": "a", "location": "1,2"}',
    '{"truckId": "a", "location": null}',
    '{"extra": [1, {}], "location": "0.299,-0.001", "truckId": "\\u00e9"}',
    *(position(0, "b", text)["payload"] for text in _BAD_LOCATIONS),
]
_BAD_TIMESTAMPS = [
    None,
    b"\xff",
    b"1970-02-30T00:00:00Z",
    b"1970-01-01T24:00:00Z",
    b"1970-01-01T00:00:60Z",
    b"1970-01-01",
]


def write_edge_case_tables(tables: Tables, seed: int) -> Tables:
    generator = _EdgeCaseGenerator(seed)
    topic_log = generator.log()
    rows_by_table = {
        "cities": generator.cities(),
        "truck_statuses": generator.feed(generator.statuses()),
        "logistic_tasks": generator.feed(generator.tasks()),
        "location_messages": generator.feed(generator.positions()),
        "supply_counts": generator.feed(
            [
                supply(ts, *generator.count(), generator.or_null("X"))
                for ts in generator.times(300)
            ]
        ),
        "demand_counts": generator.feed(
            [demand(ts, *generator.count()) for ts in generator.times(300)]
        ),
        "truck_readings": generator.with_copies(generator.readings()),
        "topic_log": generator.with_copies(topic_log),
        "send_receipts": generator.with_copies(generator.receipts(topic_log)),
    }
    for name, rows in rows_by_table.items():
        generator.shuffle(rows)
        for file_index in range(3):
            tables.add(name, rows[file_index::3])
    tables.add("feed_deliveries", generator.deliveries(rows_by_table))
    return tables


class _EdgeCaseGenerator(random.Random):
    def pick(self, values: list):
        return self.or_null(self.choice(values))

    def or_null(self, value):
        return None if self.random() < 0.03 else value

    def flag(self) -> bool | None:
        return self.pick([True, True, False])

    def times(self, count: int) -> list[float | None]:
        seconds = sorted(self.randrange(_SPAN_MS // 1000) for _ in range(count))
        offsets = [0, 0, 0, 0, -1, -0.001, 0.999, 1, 9, 10, 11, 500]
        clock_skews = [0] * 60 + [-3_000, -5_000, -11_000, -12_000, -70_000, 14_000]
        return [
            self.or_null(
                _START_MS + 1000 * s + self.choice(offsets) + self.choice(clock_skews)
            )
            for s in seconds
        ]

    def feed(self, messages: list[dict]) -> list[dict]:
        arrivals = list(enumerate(messages))
        duplicates = self.sample(arrivals, len(messages) // 12)
        arrivals += [
            (index + self.randrange(9), message) for index, message in duplicates
        ]
        arrivals += [arrivals[len(messages) // 2]] * 25
        arrivals.sort(key=lambda arrival: arrival[0])
        sequence_numbers = sorted(self.sample(range(-(10**12), 10**12), len(arrivals)))
        return [
            {**message, "seq": seq}
            for seq, (_, message) in zip(sequence_numbers, arrivals)
        ]

    def with_copies(self, records: list[dict]) -> list[dict]:
        return records + self.sample(records, len(records) // 10) + [records[0]] * 20

    def count(self) -> tuple:
        return self.pick(_CITIES), self.pick(
            [0, -3, 1, 2, 5, 64, 2**31 - 1, 2**31 - 1, -(2**31)]
        )

    def cities(self) -> list[dict]:
        populations = [None, 0, 900]
        return [
            {
                **row,
                "number_of_citizens": self.pick(populations),
                "special_laws": self.flag(),
            }
            for row in _CITY_DIRECTORY
        ]

    def statuses(self) -> list[dict]:
        reports = []
        for index, ts in enumerate(self.times(700)):
            mileage = self.pick(
                [index / 4] * 12 + [0.0, -0.0, -1.0, 999999.99, _NAN, float("inf")]
            )
            report = status(
                ts,
                self.pick(_CITIES),
                self.flag(),
                self.pick(_TRUCKS),
                self.pick(["X", "X", "Y", ""]),
                mileage,
            )
            reports.append({**report, "location": self.or_null(report["location"])})
        return reports

    def tasks(self) -> list[dict]:
        requests = [
            task(ts, self.pick(_CITIES), self.pick([*_TRUCKS, *"efghijkl"]))
            for ts in self.times(900)
        ]
        return requests + [
            task(500_000 + index, "BIRCH", f"surge-{index}") for index in range(30)
        ]

    def positions(self) -> list[dict]:
        messages = []
        for ts in self.times(700):
            truck_id = self.choice(_TRUCKS[:11])
            # Some trucks move slowly enough to appear stopped. The others all move at the same speed.
            leg = int((ts or 0) // (200_000 if truck_id in ("flood", "d") else 40_000))
            message = position(ts, truck_id, _ROUTE[leg % len(_ROUTE)])
            messages.append(
                {**message, "payload": self.choice(_PAYLOADS)}
                if self.random() < 0.12
                else message
            )
        return messages

    def readings(self) -> list[dict]:
        coordinates = [(row["latitude"], row["longitude"]) for row in _CITY_DIRECTORY]
        coordinates += [
            (10.125, 0.125),
            (10.005, -0.0),
            (-0.001, 2.675),
            (-20.0, -179.996),
            (90.0, -180.0),
            (_NAN, 1.0),
        ]
        mileages = [
            15000.5,
            -2.5,
            -0.4,
            0.49999999999999994,
            123456.78,
            9e14,
            1e15,
            _NAN,
        ]
        return [
            {
                "reading_id": reading_id,
                "read_at": ts,
                "truck_id": self.pick([*_TRUCKS, 'rig "7" \\']),
                "raw_mileage": self.pick(mileages),
                "available": self.flag(),
                "city": self.pick(_CITIES),
                **dict(zip(("latitude", "longitude"), self.choice(coordinates))),
            }
            for reading_id, ts in enumerate(self.times(400))
        ]

    def log(self) -> list[dict]:
        records, offsets = [], {}
        for ts in self.times(900):
            topic = self.choice(
                ["trucks_status", "trucks_status", "logistic_tasks", "LOCATION"]
            )
            topic_partition = topic, self.choice([0, 0, 1, 2])
            offsets[topic_partition] = offsets.get(
                topic_partition, 65_500
            ) + self.choice([1] * 20 + [2, 70_000])
            value = self.damaged(self.value(topic))
            record = {
                "ts": ts,
                "log_offset": offsets[topic_partition],
                "msg_value": value,
                "headers": self.headers(ts),
            }
            records.append(
                {**record, "topic": topic, "log_partition": topic_partition[1]}
            )
        return records

    def value(self, topic: str) -> bytes:
        entity_id = self.choice(_TRUCKS)
        city_name = self.choice(_CITIES)
        if topic == "trucks_status":
            return frame(
                100001,
                entity_id,
                self.choice([1.5, -0.0, 5e-324, 1e308, _NAN]),
                self.random() < 0.7,
                city_name,
                "X",
            )
        return (
            frame(100002, entity_id, city_name)
            if topic == "logistic_tasks"
            else position(0, entity_id, "1,2")["payload"].encode()
        )

    def damaged(self, value: bytes) -> bytes | None:
        index = self.randrange(len(value))
        corrupted = (
            value[:index]
            + bytes([self.choice([0xFF, 0x02, 0x01])])
            + value[index + 1 :]
        )
        return self.pick(
            [value] * 16
            + [
                b"",
                value[:index],
                value + b"\x00",
                corrupted,
                corrupted,
                b"\x00\xff" + value[2:],
            ]
        )

    def headers(self, ts: float | None) -> list[dict] | None:
        sent_at = datetime(1970, 1, 1) + timedelta(
            milliseconds=(ts or 0) + self.choice([0, 0, 1000, 1001, -1001])
        )
        iso_timestamp = f"{sent_at:%Y-%m-%dT%H:%M:%S.%f}999"[
            : self.choice([19, 21, 23, 26, 29])
        ]
        valid, invalid = (
            {"key": "Timestamp", "value": value}
            for value in (f"{iso_timestamp}Z".encode(), self.choice(_BAD_TIMESTAMPS))
        )
        return self.pick(
            [[valid]] * 5
            + [
                [],
                [invalid],
                [valid, invalid],
                [invalid, valid],
                [{**valid, "key": "timestamp"}],
                [valid, None],
            ]
        )

    def deliveries(self, rows_by_table: dict[str, list[dict]]) -> list[dict]:
        feeds = {
            "status_seq": "truck_statuses",
            "task_seq": "logistic_tasks",
            "position_seq": "location_messages",
        }
        return [
            {
                "delivery_no": index * 50_000,
                "delivered_at": _START_MS + index * 100_000.5,
                **{
                    column: self.choice(rows_by_table[feed])["seq"]
                    for column, feed in feeds.items()
                },
            }
            for index in range(9)
        ]

    def receipts(self, topic_log: list[dict]) -> list[dict]:
        return [
            {
                "send_id": send_id,
                "producer": self.pick(["p", "q"]),
                "topic": record["topic"],
                "sent_at": record["ts"],
                "answered_at": self.or_null(
                    (record["ts"] or 0) + self.randrange(-5, 200)
                ),
                "log_partition": self.or_null(record["log_partition"]),
                "log_offset": self.or_null(
                    record["log_offset"] + self.choice([0] * 12 + [1, 10**6])
                ),
                "error_text": self.choice([None] * 12 + ["", "timed out"]),
            }
            for send_id, record in enumerate(self.choices(topic_log, k=len(topic_log)))
        ]
