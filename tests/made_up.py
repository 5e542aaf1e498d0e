"""Synthetic test data: small tables of edge-case records, malformed lines and malformed reports."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from outskirts.operators.recipes import RECIPES, SWEEP_KS
from outskirts.schema import CATEGORIES, FEATURES, FIELD_TYPES, FIELDS, NUMERICS
from outskirts.sources.tables import CONNECTIONS_SCHEMA, SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}
# The last two sort differently by code point than by UTF-16 code unit.
SERVICES = [
    "web",
    "Web",
    "web ",
    "mail",
    "pórtal",
    "it's \\ `odd`",
    "x" * 320,
    "～",
    "\U0001f600",
]
LABELS = ["normal."] * 5 + ["flood.", "scan.", "hum.", "Normal.", None]
FEED_START = datetime(2025, 3, 6)


def make_record(record_id: int = 0, **values) -> dict:
    """Return a connection record with the given field overrides. Numeric fields default to zero."""
    string_defaults = {
        "protocol_type": "tcp",
        "service": "web",
        "flag": "DONE",
        "label": "normal.",
    }
    numeric_defaults = {
        name: 0.0 if FIELD_TYPES[name] == "double" else 0 for name in NUMERICS
    }
    return {"record_id": record_id, **numeric_defaults, **string_defaults, **values}


def make_line(**values) -> str:
    """Return a record from :func:`make_record` formatted as a CSV capture line."""
    record = make_record(**values)
    return ",".join(
        "" if record[name] is None else str(record[name]) for name in FIELDS
    )


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema string."""
    fields = (field.replace("`", "").split() for field in schema.split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def make_df(spark, rows: list[dict], schema: str = CONNECTIONS_SCHEMA):
    """Build a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
            row_group_size=200,
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return all tables, covering heavy duplication, nulls, extreme values, ties, late data and malformed files."""
    rng = random.Random(7)
    train = random_connections(rng, 900)
    test = random_connections(rng, 300) + [
        {**row, "record_id": 1000 + row["record_id"]} for row in train[::3]
    ]
    test += [
        make_record(5001, src_bytes=2**31 - 1, dst_bytes=2**31 - 1, label="unlisted."),
        make_record(
            5002,
            src_bytes=2**31 - 1,
            dst_bytes=2**31 - 1,
            service=None,
            protocol_type=None,
        ),
        make_record(
            5003, service="unseen", num_outbound_cmds=3, duration=900_000, label=None
        ),
        make_record(5004, service="", flag="NEW", is_host_login=1, duration=-800_000),
    ]
    return {
        "train_connections": train,
        "test_connections": test,
        "connection_lines": _make_lines(rng),
        "connection_feed": _make_feed(rng),
        "run_reports": _make_reports(rng),
        "supplied_centers": centers(rng),
        "label_families": [
            {"label": label, "family": family}
            for label, family in [
                ("normal.", "normal"),
                ("flood.", "flood"),
                ("scan.", "probe"),
                ("hum.", None),
            ]
        ],
        "embeddings": _make_embeddings(rng),
    }


def random_record(rng: random.Random, record_id: int) -> dict:
    """Return a random valid record with heavy-tailed byte counts."""
    return make_record(
        record_id,
        duration=rng.choice([0, 0, 0, -1, rng.randrange(5000)]),
        protocol_type=rng.choice(["tcp", "tcp", "udp", "TCP"]),
        service=rng.choice(SERVICES),
        flag=rng.choice(["DONE", "DONE", "REFUSED"]),
        src_bytes=min(int(rng.lognormvariate(6, 3.5)), 10**9),
        dst_bytes=min(int(rng.lognormvariate(7, 2.5)), 10**9),
        logged_in=rng.randrange(2),
        count=rng.randrange(500),
        serror_rate=rng.choice([0.0, -0.0, 1.0, 1.5, round(rng.random(), 2)]),
        same_srv_rate=0.1,
        dst_host_count=255,
        label=rng.choice(LABELS),
    )


def random_connections(rng: random.Random, n_rows: int) -> list[dict]:
    """Return random records plus an all-null one. About a third are duplicates; some have null or non-finite values."""
    duplicate = random_record(random.Random(0), 0)
    rows = [
        {**duplicate, "record_id": i} if rng.random() < 1 / 3 else random_record(rng, i)
        for i in range(n_rows)
    ]
    for row in rng.sample(rows, n_rows // 15):
        row[rng.choice([*FEATURES, *CATEGORIES * 4])] = None
    for row, value in zip(
        rng.sample(rows, 3), [math.nan, math.inf, -math.inf], strict=True
    ):
        row["rerror_rate"] = value
    return [*rows, {"record_id": n_rows, **dict.fromkeys(FIELDS)}]


def centers(rng: random.Random) -> list[dict]:
    """Return cluster centers for each k. Each set includes one duplicate center and one outlier center."""
    rows = []
    for k in SWEEP_KS:
        records = [random_record(rng, record_id) for record_id in range(k)]
        records[3] |= {
            "src_bytes": 2 * 10**9,
            "dst_bytes": 2 * 10**9,
            "service": "nowhere",
        }
        center_rows = [
            {**row, "center": [row[name] + rng.random() / 50 for name in NUMERICS]}
            for row in records
        ]
        center_rows[k - 2] = center_rows[1]
        rows += [
            {**row, "k": k, "cluster_no": cluster_no}
            for cluster_no, row in enumerate(center_rows)
        ]
    rng.shuffle(rows)
    return rows


EDGE_CASE_NUMBERS = [
    "",
    "?",
    "12.0",
    "007",
    "+3",
    "-0",
    "1e3",
    "3000000000",
    "-2147483648",
    " 1",
    "1 ",
    "1.5d",
    "0x1p3",
    "٣",
]
EDGE_CASE_NUMBERS += [
    ".",
    ".5",
    "5.",
    "1.2.3",
    "NaN",
    "nan",
    "Infinity",
    "-Infinity",
    "Inf",
    "1e999",
    "1e",
    "-",
    "9" * 400,
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    " web ",
    "größe",
    "a\\b",
    "\\",
    "#x",
    "'x'",
    "a\tb",
    "\x00x",
    "a￿b",
    "null",
    " ",
]


def make_malformed_lines() -> list[str]:
    """Return capture lines covering each type of malformed input."""
    valid = make_line()
    lines = [
        make_line(**{name: text})
        for name in ("duration", "count", "serror_rate")
        for text in EDGE_CASE_NUMBERS
    ]
    lines += [
        make_line(**{name: text})
        for name in ("service", "label")
        for text in EDGE_CASE_TEXTS
    ]
    lines += [
        make_line(hot="x", serror_rate="NaN"),
        make_line(serror_rate="NaN", dst_host_count=""),
    ]
    lines += [
        "",
        "   ",
        "\t",
        ",",
        "," * 41,
        "#" + valid,
        valid + ",extra",
        valid + valid,
        valid[:40],
        "junk " * 2000,
    ]
    return [*lines, ",".join(FIELDS), valid.replace(",", ";"), valid.rpartition(",")[0]]


def _make_lines(rng: random.Random) -> list[dict]:
    files = [
        ("train", "day 1+2.csv"),
        ("train", "001"),
        ("train", "_a=b%20.csv"),
        ("test", "später#[1].csv"),
    ]
    lines = [
        make_line(**row) for row in random_connections(rng, 500)
    ] + make_malformed_lines()
    source_files = rng.choices(files, [5, 1, 1, 2], k=len(lines))
    return [
        {
            "line_id": line_id,
            "data_set": data_set,
            "file_name": file_name,
            "raw_line": line,
        }
        for line_id, (line, (data_set, file_name)) in enumerate(
            zip(lines, source_files, strict=True)
        )
    ]


def _make_feed(rng: random.Random) -> list[dict]:
    rows = []
    for row in random_connections(rng, 700):
        event_time = FEED_START + timedelta(
            minutes=30 * rng.randrange(240), microseconds=rng.choice([0, 0, 1, 999_999])
        )
        delay = timedelta(minutes=rng.choice([0, 1, 1, -90, 60, 61, 3000]))
        if rng.random() < 0.4:
            row |= {
                "src_bytes": 2 * 10**9,
                "dst_bytes": 2 * 10**9 + rng.randrange(1000),
            }
        sensor_id = rng.choice([7, 7, 7, 2**40, None])
        captured_at = event_time if rng.random() < 0.95 else None
        rows.append(
            {
                **row,
                "sensor_id": sensor_id,
                "captured_at": captured_at,
                "received_at": event_time + delay,
            }
        )
    rows.append(
        {
            **rows[0],
            "record_id": 9000,
            "captured_at": datetime(1969, 12, 31, 23, 59, 59),
        }
    )
    rows.append(
        {**rows[1], "record_id": 9001, "captured_at": FEED_START + timedelta(days=11)}
    )
    return rows + rng.choices(rows, k=80)


def make_report(
    series: str,
    title: str,
    score,
    timestamp: str = "202503090230",
    seconds=12.5,
    subfolder: str = "",
) -> dict:
    """Return a row for the ``run_reports`` table."""
    path = f"{series}/{subfolder}results{timestamp}_{title.replace(' ', '_')}.txt"
    return {
        "file_path": path,
        "series": series,
        "content": f"{title}\nScore={score}\nDuration={seconds}\n",
    }


def _make_reports(rng: random.Random) -> list[dict]:
    rows = []
    for series in ("spring", "summer run"):
        for recipe in RECIPES:
            for k in rng.sample([*SWEEP_KS, 150], 8):
                score = rng.choice(
                    [7000 / k, 7000 / k, -30 / k, 0.0, rng.random() * 100]
                )
                rows.append(
                    make_report(
                        series,
                        recipe.title.format(k=k),
                        score,
                        seconds=rng.randrange(1, 9) * k,
                    )
                )
    title = "K-means (20) simple"
    rows += [
        make_report("spring", title, 1, "202512312359", subfolder=name)
        for name in ("a/", "～/", "\U0001f600/")
    ]
    invalid_timestamps = ["202502291200", "202501012400", "202501011260", "20250101120"]
    rows += [
        make_report("odd", title, 2, timestamp) for timestamp in invalid_timestamps
    ]
    scores = [
        "1.3E7",
        "-.5",
        "+2.",
        "NaN",
        "Infinity",
        "4,500",
        "",
        "1e999",
        " 1",
        "1d",
    ]
    rows += [make_report("odd", f"lone ({k})", score) for k, score in enumerate(scores)]
    titles = [
        "no k",
        "two (20) ks (30)",
        "long (1234567890) (7)",
        "k-means (020) simple",
        " (5)",
        "tight(20)",
    ]
    rows += [make_report("odd", edge_case_title, 3) for edge_case_title in titles]
    contents = [
        None,
        "",
        "\n\n\n",
        f"{title}\nScore=1\n",
        f"{title}\nScore=1\n\n",
        f"{title}\nScore=1\nDuration=2\r",
    ]
    contents += [
        f"{title}\r\nScore=1\r\nDuration=2",
        f"{title}\nScore=1\nDuration=2\n{'note ' * 500}",
    ]
    rows += [
        {**make_report("odd", title, 0, subfolder=f"{i}/"), "content": text}
        for i, text in enumerate(contents)
    ]
    return [
        *rows,
        {**make_report("notes only", title, 1), "file_path": "notes only/notes.txt"},
    ]


def _make_embeddings(rng: random.Random) -> list[dict]:
    vectors = [
        [rng.gauss(rng.randrange(3) * 5, 1) for _ in range(dim)]
        for dim in (4, 6)
        for _ in range(120)
    ]
    vectors += [None, [], [1.0]] + [
        [invalid, 1.0, 2.0, 3.0] for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
