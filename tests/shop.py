"""Generate a small dataset with frequent ties, hot keys and edge-case values.

All data is synthetic, including the corrupted text.
"""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wakeline.sources.dataset import SCHEMAS
from wakeline.tables import (
    ALL_TABLES,
    CUSTOMERS,
    ITEMS,
    ORDER_TABLES,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SELLERS,
    ColumnType,
    TableSpec,
)

Tables = Mapping[str, Sequence[tuple]]

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "NULL",
        "NA",
        "None",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "#first",
    ),
    *("two\nlines", "cr\rlf\r\n", "tab\t", "é", "é", "\U0001f600", "～", "x" * 256),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2024-03-10 02:30:00",
        "2024-03-05T10:00:00Z",
        "2024-03-05 10:00:00.5",
        "2024-03-05",
    ),
    *(
        "1709632800",
        "1709632800123",
        "1709632800123456",
        "1969-12-31 23:59:59.25",
        "1582-10-10",
    ),
    *(
        "2024-02-30",
        "2024-03-05 24:00:00",
        "2024-03-05 10:00",
        "2024-03-05Z",
        " 2024-03-05",
    ),
    *(
        "2024-03-05 10:00:00.1234567",
        "2024-03-05\n",
        "17096328001",
        "0000-00-00",
        "soon",
        "",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        "02",
        "1.5",
        "2.49",
        "-2.5",
        "-2.345",
        "-0",
        "-0.001",
        "99999999.994",
        "99999999.995",
    ),
    *(
        "2147483647",
        "2147483648",
        "1e3",
        "+1",
        ".5",
        "5.",
        " 1",
        "1,5",
        "ten",
        "null",
        "",
    ),
]

_IDS = {
    "order_id": [
        "demo1",
        "demo'${x}",
        "DEMO3",
        "demo4",
        "a|1",
        *(f"o{n}" for n in range(45)),
    ],
    "customer_id": ["guest", "o1", "\U0001f600", "～", *(f"c{n}" for n in range(20))],
    "customer_unique_id": ["c1", *(f"p{n}" for n in range(150))],
    "product_id": [f"i{n}" for n in range(10)],
    "review_id": [f"r{n}" for n in range(12)],
    "seller_id": [f"s{n}" for n in range(6)],
    "product_category_name": ["toys", "bed", "art", "audio"],
    "order_status": [
        "processing",
        "delivered",
        "Delivered",
        "approved",
        "shipped",
        "canceled",
    ],
    "order_item_id": [1, 2, 3, 4],
    "payment_sequential": [1, 2],
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_START_TIME = datetime(2024, 3, 1)
_WEIGHTED_TABLES = [
    *ALL_TABLES,
    CUSTOMERS,
    ORDERS,
    ORDERS,
    ORDERS,
    ITEMS,
    ITEMS,
    PAYMENTS,
]


def write(tables: Tables, output_dir: Path, num_files: int = 3) -> str:
    """Write each dataset table as a Parquet directory, splitting rows round-robin across files."""
    for name, columns in SCHEMAS.items():
        rows = tables.get(name, [])
        for file_index in range(num_files if rows else 1):
            write_parquet_file(
                columns,
                rows[file_index::num_files],
                output_dir / f"{name}.parquet/{file_index}.parquet",
            )
    return str(output_dir)


def write_parquet_file(
    columns: Mapping[str, str], rows: Sequence[tuple], path: Path
) -> None:
    schema = pa.schema({name: _ARROW_TYPES[type_] for name, type_ in columns.items()})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema), path
    )


def generate_edge_case_tables(seed: int) -> Tables:
    generator = _ShopDataGenerator(seed)
    tables = {
        "cdc_events": generator.events(900),
        "staged_changes": generator.staged_changes(60),
        "replay_files": generator.replay_files(),
        "topic_messages": generator.topic_messages(300),
        "task_runs": generator.task_runs(80),
        **{f"csv_{table.name}": generator.export(table) for table in ALL_TABLES},
    }
    for record_id in range(1000, 1060):
        op = generator.op()
        src_file = f"raw/public/{REVIEWS.name}/{record_id % 7}.parquet"
        change = (REVIEWS.name, op, generator.payload(REVIEWS, op))
        if record_id % 7 < 4:
            tables["cdc_events"].append(
                (record_id, *change, src_file, generator.moment())
            )
        else:
            tables["staged_changes"].append(
                (src_file, record_id, datetime(2024, 3, 15), change[-1])
            )
    return tables


class _ShopDataGenerator(random.Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def moment(self) -> datetime:
        """Pick from a small set of timestamps, many at or next to the jobs' time boundaries."""
        minutes = self.choice([0, 0, 10, 20, 30, 60, 70, 150, 720])
        micros = self.choice([0, 0, 0, 1, -1])
        return _START_TIME + timedelta(
            self.choice([0, 1, 6, 7, 9, 11, 14]), 60 * minutes, micros
        )

    def value(
        self, column_name: str, column_type: ColumnType, include_edge_case_numbers: bool
    ) -> object:
        if self.chance(0.04):
            return None
        if column_type is ColumnType.TIME:
            return (
                self.choice(EDGE_CASE_TIMESTAMPS)
                if self.chance(0.15)
                else str(self.moment())
            )
        if self.chance(0.05) and (
            column_type is ColumnType.TEXT or include_edge_case_numbers
        ):
            return self.choice(
                EDGE_CASE_TEXTS if column_type is ColumnType.TEXT else EDGE_CASE_NUMBERS
            )
        if column_name in _IDS:
            return (
                _IDS[column_name][0]
                if self.chance(0.3)
                else self.choice(_IDS[column_name])
            )
        return self.choice(
            ["x", "y"]
            if column_type is ColumnType.TEXT
            else [7, "7", 2.5, 12345678.9, 0.0005]
        )

    def row(
        self, table: TableSpec, include_edge_case_numbers: bool = True
    ) -> dict[str, object]:
        return {
            name: self.value(name, column_type, include_edge_case_numbers)
            for name, column_type in table.columns.items()
        }

    def text_row(self, table: TableSpec) -> dict[str, str | None]:
        return {
            name: None if v is None else str(v) for name, v in self.row(table).items()
        }

    def op(self) -> str:
        return self.choice([*"IIIIUUUUUDDD", "X", "d", ""])

    def payload(
        self, table: TableSpec, op: str | None, include_edge_case_numbers: bool = True
    ) -> str:
        fields = {"Op": op, "dms_commit_ts": self.value("", ColumnType.TIME, False)}
        fields |= self.row(table, include_edge_case_numbers)
        if self.chance(0.1):
            name = self.choice(list(fields))
            fields[self.choice([name.upper(), "note"])] = fields.pop(name)
        if self.chance(0.05):
            fields.setdefault("price", "not a column of this table")
        document = json.dumps(fields, ensure_ascii=self.chance(0.5))
        malformed_payloads = [
            document[:-1],
            document[:-9],
            f"[{document}]",
            "null",
            "17",
            "",
        ]
        return self.choice(malformed_payloads) if self.chance(0.03) else document

    def events(self, count: int) -> list[tuple]:
        """Generate CDC events whose IDs are independent of load order."""
        events = []
        for event_id in self.sample(range(-count, count), count):
            table = self.choice(_WEIGHTED_TABLES)
            op = self.op()
            loaded_at = self.moment()
            src_table = (
                self.choice([None, "reviews", "Orders"])
                if self.chance(0.04)
                else table.name
            )
            change = (
                src_table,
                op,
                self.payload(table, op, loaded_at >= datetime(2024, 3, 8)),
            )
            if events and self.chance(0.08):
                _, *change, _, first_loaded_at = self.choice(events)
                loaded_at = max(loaded_at, first_loaded_at)
            src_file = f"raw/public/{src_table}/{self.choice(['LOAD1', 'LOAD2', *'abcdef'])}.parquet"
            events.append((event_id, *change, src_file, loaded_at))
        return events

    def staged_changes(self, num_files: int) -> list[tuple]:
        path_templates = [
            *["raw/public/{}/{}.parquet"] * 10,
            *(
                "raw/ops/{}/{}.parquet",
                "raw/ecommerce/{}/{}.parquet",
                "raw/republic/{}/{}.parquet",
            ),
            *(
                "raw/public/{}/2024/{}.parquet",
                "raw/public/{}{}.parquet",
                "raw/public/{}/{}.csv",
            ),
            *("raw/Public/{}/{}.parquet", "public//public/{}/{}.parquet"),
        ]
        records = {}
        for _ in range(num_files):
            table = self.choice(_WEIGHTED_TABLES)
            path = self.choice(path_templates).format(
                table.name, self.choice("abcdefghijklmnopqrstuvw")
            )
            for row_no in self.sample(range(1, 40), self.randint(1, 9)):
                offset_seconds = self.choice([-600, -1, 0, 599.999999, 600, 3000])
                arrived_at = datetime(2024, 3, 15) + timedelta(seconds=offset_seconds)
                op = None if self.chance(0.1) else self.op()
                records[path, row_no] = (
                    path,
                    row_no,
                    arrived_at,
                    self.payload(table, op),
                )
        return list(records.values())

    def replay_files(self) -> list[tuple]:
        def make_entry(table: TableSpec) -> dict[str, str | None]:
            row = {"price": "not a column of this table", **self.text_row(table)}
            return (
                {**row, "order_id": f"new{self.randrange(25)}"}
                if self.chance(0.6)
                else row
            )

        def make_batch_json() -> str:
            return json.dumps(
                {t.name: [make_entry(t) for _ in range(9)] for t in ORDER_TABLES}
            )

        file_names = [f"batch_{n:05d}.json" for n in (4, 1, 2, 6, 5, 8, 0, 123456)]
        file_names += [
            "batch_7.json",
            "batch_000007.json",
            "batch_00007.json.bak",
            "notes.txt",
        ]
        return [
            *((name, make_batch_json()) for name in file_names),
            ("batch_00003.json", '{"orders": null, "order_items": []}'),
            ("batch_00007.json", make_batch_json()[:-20]),
            ("batch_00009.json", f"[{make_batch_json()}]"),
            ("batch_00010.json", ""),
        ]

    def topic_messages(self, count: int) -> list[tuple]:
        messages, latest_by_key = [], {}
        for offset in range(count):
            table = self.choice([ORDERS, ORDERS, ORDERS, CUSTOMERS, SELLERS])
            topic = (
                "dbserver1"
                if self.chance(0.03)
                else f"dbserver1.inventory.{table.name}"
            )
            after = self.row(table)
            key = (table.name, after[table.keys[0]])
            before = (
                self.choice([None, "{}", after])
                if self.chance(0.2)
                else latest_by_key.get(key)
            )
            latest_by_key[key] = after
            ts_ms = self.choice(
                [1709632800000 + self.randrange(5)] * 9 + ["1709632800009", 17]
            )
            envelope = {
                "op": self.choice([*"rcuuuuddX", None]),
                "before": before,
                "after": (
                    self.choice([None, {}, [after]]) if self.chance(0.08) else after
                ),
                "source": None if self.chance(0.03) else {"ts_ms": ts_ms},
            }
            envelope_variants = [
                envelope,
                {"schema": {}, "payload": envelope},
                {**envelope, "payload": 1},
            ]
            value = json.dumps(self.choice(envelope_variants))
            value = (
                self.choice([None, value[:-5], "null"]) if self.chance(0.08) else value
            )
            message = (
                topic,
                self.choice([0, 0, 0, 1]),
                offset,
                self.moment(),
                None,
                value,
            )
            messages += [message] * self.choice([1, 1, 1, 2])
        return self.sample(messages, len(messages))

    def task_runs(self, count: int) -> list[tuple]:
        tasks = [*["T_MERGE_MIRROR"] * 4, "T_LOAD_S3", "t_merge_mirror"]
        states = ["SUCCEEDED", "SUCCEEDED", "FAILED", "FAILED", "FAILED", "SKIPPED"]
        errors = [None, "made-up\nerror"]
        return [
            (
                run_id,
                self.choice(tasks),
                self.choice(states),
                self.moment(),
                None,
                self.choice(errors),
            )
            for run_id in self.sample(range(count), count)
        ]

    def export(self, table: TableSpec) -> list[tuple]:
        """Generate export rows for most known keys, plus random keys and exact duplicates."""
        key_column = table.keys[0]
        known_keys = [
            value for value in _IDS[key_column] * len(table.keys) if self.chance(0.85)
        ]
        rows = [{**self.text_row(table), key_column: value} for value in known_keys]
        rows += [
            {**self.text_row(table), key_column: self.choice([None, *known_keys])}
            for _ in known_keys[::8]
        ]
        rows += [
            {**self.text_row(table), key_column: value}
            for value in self.sample(EDGE_CASE_TEXTS, 8)
        ]
        return [tuple(row.values()) for row in rows + self.sample(rows, len(rows) // 4)]
