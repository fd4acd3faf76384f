"""Small crime tables consisting mostly of edge cases. All values are synthetic and deliberately corrupted."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallyframe.sources.crime_tables import COLUMNS, SCHEMAS, STANDARD_HEADER
from tests.support import make_arrow_table

HEADER_LINE = ",".join(STANDARD_HEADER)

_TIMES = [
    "01/31/2015 09:05:00 PM",
    "03/08/2015 02:30:00 am",
    "11/01/2015 01:30:00 AM",
    "02/29/2016 12:00:00 AM",
    "12/25/2016 12:00:00 pM",
    "12/25/2016 11:59:59 AM",
    "02/29/2015 01:00:00 AM",
    "01/01/2015 13:00:00 PM",
    "01/01/2015 00:30:00 AM",
    "01/01/0000 01:00:00 AM",
    "2015-01-01T10:00:00",
]
_FLAGS = ["true", "false", "TRUE", "fAlSe", "Y", "fal\u017fe"]
_NUMBERS = ["7", "007", "12.0", "1234567890", "-3", "\u0663"]
_COORDINATES = [
    "0",
    "999",
    "1000",
    "1500",
    "1999",
    "2000",
    "3000",
    "3999",
    "9000",
    "N/A",
]
_DEGREES = ["31.5", "-90", "90.01", "180", "-180.5", "NaN", "1e1", "31.", ".5"]
_VALUES = {
    "id": [*map(str, range(1, 120)), "ID", "id"],
    "case_number": [f"C{number}" for number in range(600)],
    "crime_date": _TIMES,
    "block": [
        "1 ELM",
        "1  ELM",
        "1 elm",
        "\uff5e",
        "\U0001f6a7",
        *(f"{number} OAK" for number in range(9)),
    ],
    "iucr": ["0109", "109", "15D"],
    "primary_type": ["THEFT", "c", "b, c", "theft"],
    "description": ["a", "a, b", '6" PIPE', "back\\", "NULL", "two\nlines", "x" * 4500],
    "location_description": [
        "a",
        "a, b",
        "c",
        "b, c",
        "CAFÉ",
        "CAFE\u0301",
        "YARD\u00a0",
    ],
    "arrest": _FLAGS,
    "domestic": _FLAGS,
    "beat": ["0111", "0112", "0211", "111"],
    "district": ["001", "002", "1"],
    "ward": _NUMBERS,
    "community_area": _NUMBERS,
    "fbi_code": ["06", "08B"],
    "x_coordinate": _COORDINATES,
    "y_coordinate": _COORDINATES,
    "crime_year": ["2012", "2014", "2015", "2016", "15", "20150"],
    "updated_on": [
        *_TIMES,
        "01/01/0001 12:00:00 AM",
        "10/10/1582 05:00:00 PM",
        "12/31/9999 11:59:59 PM",
    ],
    "latitude": _DEGREES,
    "longitude": _DEGREES,
    "crime_location": [f"({number}, 1)" for number in range(60)],
}
_EXTRACT_HEADERS = [
    HEADER_LINE,
    " ID , Primary Type ,Location Description",
    "Primary Type,Location Description,Primary Type,cnt,",
    '"ID","Primary Type","Location Description"',
    ",geo.beat,ID,id",
    'Location Description,Primary Type,"Note',
    "",
]
_EXTRACT_LINES = [
    "1,a,b",
    "2,b",
    "3,a,b,c,d,e,f",
    "",
    " \t",
    ",,",
    'x,"open',
    'shut",y',
    '4,"a, b", c ',
    "ID,z",
]
_REQUESTS = [
    ["Primary Type", "Location Description"],
    ["Location Description", "Primary Type"],
    ["Description", "Location Description"],
    ["Year"],
    ["Ward", "Ward"],
    ["ID"],
    ["Ward", None],
    ["ward"],
    ["Ward Ward"],
    ["Arrest", "Beat", "Ward"],
    [],
    None,
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in (
        SCHEMAS | {"lineitem": "l_suppkey bigint, l_returnflag string"}
    ).items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_header_only_tables(folder: Path) -> str:
    """Write tables that contain headers and commands but no data records."""
    headers = [("only.csv", 1, HEADER_LINE)]
    commands = _random_commands(random.Random(1))
    return write_tables(
        folder, crimes=[STANDARD_HEADER], crime_lines=headers, count_commands=commands
    )


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write tables with nulls, padding, duplicates, ties and malformed text, in random row order."""
    rng = random.Random(seed)
    crimes = [_random_record(rng) for _ in range(300)]
    start_time = datetime(2017, 1, 1)
    operations = ["upsert"] * 5 + ["delete", "delete", "UPSERT", None]
    updates = [
        (
            update_id,
            start_time + timedelta(hours=12 * rng.randrange(20)),
            rng.choice(operations),
            *_random_record(rng),
        )
        for update_id in range(200)
    ]
    extracts = [
        [header, *rng.choices(_EXTRACT_LINES, k=rng.randrange(25))]
        for header in _EXTRACT_HEADERS * 3
    ]
    tables = {
        "crimes": [
            *crimes,
            *crimes[:20],
            *[crimes[0]] * 150,
            STANDARD_HEADER,
            (None,) * len(COLUMNS),
        ],
        "crime_lines": _number_lines(
            [
                [HEADER_LINE, *(_random_line(rng) for _ in range(size))]
                for size in (150, 0, 40)
            ]
        ),
        "extract_lines": _number_lines(extracts),
        "crime_updates": [*updates, *updates[:30]],
        "count_commands": _random_commands(rng),
        "lineitem": [
            (rng.choice([1, -2, None, 2**40]), rng.choice(["A", " A", "", None]))
            for _ in range(60)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(folder, **tables)


def _random_record(rng: random.Random) -> tuple:
    def sample_value(column: str) -> str | None:
        text = rng.choice(_VALUES[column])
        return rng.choices(
            [text, f" {text}\t", f"\x00{text}\x1f", "", " ", None], [20, 2, 1, 1, 1, 1]
        )[0]

    return tuple(map(sample_value, COLUMNS))


def _random_line(rng: random.Random) -> str:
    def format_field(text: str | None) -> str:
        text = (text or "").replace("\n", " ")
        is_quoted = rng.random() < (0.9 if "," in text or '"' in text else 0.05)
        return ' "' + text.replace('"', '""') + '"' if is_quoted else text

    line = ",".join(map(format_field, _random_record(rng)))
    malformed = [
        line[: rng.randrange(len(line))],
        f"{line},extra",
        "",
        "\t ",
        ",,,",
        f" {HEADER_LINE}",
        '"ID",x',
    ]
    return line if rng.random() < 0.8 else rng.choice(malformed)


def _number_lines(files: list[list[str]]) -> list[tuple]:
    return [
        (f"file {i}.csv", line_no, line)
        for i, lines in enumerate(files)
        for line_no, line in enumerate(lines, start=1)
    ]


def _random_commands(rng: random.Random) -> list[tuple]:
    commands = ["count"] * 6 + [
        "calculated",
        "calculated",
        "save",
        "categories",
        "COUNT",
        None,
    ]
    return [
        (
            command_id,
            rng.choice([1, 1, 1, *range(2, 12)]),
            datetime(2017, 3, 12, 2, rng.randrange(6)),
            command,
            categories,
        )
        for command_id, (command, categories) in enumerate(
            zip(rng.choices(commands, k=150), rng.choices(_REQUESTS, k=150))
        )
    ]
