"""Small random input tables with low-cardinality values, so ties, duplicates and nulls are common."""

from __future__ import annotations

import json
import random
from datetime import date
from pathlib import Path

from pyspark.sql.types import ArrayType, DataType, StructType

from tallyhouse.sources import tables
from tallyhouse.sources.tables import MONTH_PARTITION_COLUMNS, Table
from tests.support import utc_timestamp, append_table_rows

_TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "a b",
    "10",
    "9",
    "NULL",
    'x,"y"\n',
    "\uff21",
    "\U0001f5f3",
]
_IDS = [*_TEXTS, *map(str, range(20))]
_TIMES = [
    "1969-12-31T23:59:59.5",
    "2021-08-31T23:55",
    "2021-09-01T00:30",
    "2021-09-01T00:30:00.5",
]

_VALUES_BY_TYPE = {
    "string": _TEXTS,
    "int": [-1, 0, 1, 2],
    "bigint": [-3, 0, 1, 2, 3, 2**40],
    "double": [-1.0, 0.0, 0.25, 5.25, 10.25, 100.0],
    "date": [date(1969, 12, 31), date(2019, 5, 31), date(2021, 8, 1), date(2021, 9, 1)],
    "timestamp": [
        utc_timestamp(time)
        for time in [*_TIMES, "2021-09-01T09:00", "2021-09-25T23:59"]
    ],
}

# Overrides for columns where the jobs match specific values, keyed by "<name> <type>".
_VALUES_BY_COLUMN = {
    **dict.fromkeys(["id string", "activity_id string", "video_id string"], _IDS),
    **dict.fromkeys(["wahljahr int", "election_year int"], [2012, 2017, 2022, 2027]),
    "folder_year int": [2019, 2020],
    "folder_month int": [5, 11],
    "bundesland string": ["Nordrhein-Westfalen", "Bayern", "bayern ", ""],
    "wahlkreis_id string": ["0", "00", "5", "1"],
    "gebietstyp string": ["Wahlbezirk", "Wahlbezirk", "Land", "land"],
    "gebietsnummer string": ["162", "162", "0162"],
    "stimmbezirksart string": ["11", "21"],
    "stadt string": ["a", ""],
    "erst_zweitstimme string": ["1", "2", "3"],
    "gebietsart string": ["Bund", "Land", "Wahlkreis", "Wahlkreis"],
    "ueggebietsart string": ["BUND", "LAND", "Land", "LAND "],
    **dict.fromkeys(
        ["gebietsnummer bigint", "ueggebietsnummer bigint", "stimme int"], [1, 2]
    ),
    "gruppenart string": ["Partei", "Partei", "System-Gruppe"],
    "gruppenname string": [
        "a",
        "a b",
        "",
        "Wahlberechtigte",
        "Wählende",
        "Gültige",
        "Ungültige",
    ],
    "wahltag string": ["26.09.2021", "01.09.2021", "31.09.2021"],
}

# Per table: the non-nullable columns, and a key that is unique apart from exact duplicate rows.
_ACTIVITY_VERSION_KEY = ("id", "aktualisiert", *MONTH_PARTITION_COLUMNS)
_ELECTION_KEY = ("wahljahr", "wahltyp", "bundesland")
_TABLE_CONSTRAINTS = (
    (tables.VIDEO_SNAPSHOTS, ("video_id", "fetched_at"), ("video_id", "fetched_at")),
    (tables.ACTIVITIES, ("id", *MONTH_PARTITION_COLUMNS), _ACTIVITY_VERSION_KEY),
    (tables.ACTIVITY_DESCRIPTORS, ("activity_id", *MONTH_PARTITION_COLUMNS), ()),
    (tables.ACTIVITY_PROCEDURES, ("activity_id", *MONTH_PARTITION_COLUMNS), ()),
    (tables.AREA_TURNOUT, _ELECTION_KEY, ()),
    (tables.TURNOUT_SOURCES, _ELECTION_KEY, ()),
    (tables.FEDERAL_RESULTS, ("election_year",), ()),
    (tables.DISTRICT_SHARES, ("wahljahr",), ()),
)

# Raw JSON templates: a tuple holds candidate values and a list defines an array of its element.
_COUNT = ("7", " 8 ", 9, "+1", "0", "", "viele", "1.5", str(2**63))
_TIME = (
    "2021-09-01T00:30:00Z",
    "2021-09-01T02:30:00+02:00",
    "2022-01-01T00:00:00.5Z",
    "gestern",
)
_DAY = ("2021-09-01", "2019-05-31", "2021-02-29", "")
_TEXT = tuple(_TEXTS)
_ITEM = {
    "id": tuple(_IDS),
    "snippet": {
        "title": _TEXT,
        "channelId": _TEXT,
        "channelTitle": _TEXT,
        "publishedAt": _TIME,
    },
    "statistics": {
        "viewCount": (*_COUNT, -1),
        "likeCount": (*_COUNT, -1),
        "commentCount": _COUNT,
    },
}
_DOCUMENT = {
    **dict.fromkeys(
        ["id", "person_id", "aktivitaetsart", "dokumentart", "titel"], _TEXT
    ),
    **{"wahlperiode": (19, 20), "datum": _DAY, "aktualisiert": _TIME},
    "fundstelle": {
        "id": _TEXT,
        "datum": _DAY,
        "verteildatum": _DAY,
        "urheber": [_TEXT],
    },
    "deskriptor": [{"name": _TEXT, "typ": _TEXT}],
    "vorgangsbezug": [{"id": _TEXT, "titel": _TEXT, "vorgangstyp": _TEXT}],
}


def write_random_tables(data_dir: Path, seed: int) -> None:
    """Write random data for every input table except the archives."""
    rng = random.Random(seed)
    for table, required_columns, key_columns in _TABLE_CONSTRAINTS:
        rows = _rows(rng, table, required_columns, 400)
        if key_columns:
            rows = list(
                {tuple(row[name] for name in key_columns): row for row in rows}.values()
            )
        append_table_rows(
            data_dir, table, [*rows, *rows[:30], *rows[:1] * (len(rows) // 2)]
        )

    raw_tables = (
        (tables.VIDEO_BATCHES, lambda: _random_body(rng, {"items": [_ITEM]})),
        (tables.ACTIVITY_PAGES, lambda: _random_body(rng, {"documents": [_DOCUMENT]})),
        (tables.STATE_SHEETS, lambda: _random_sheet(rng)),
    )
    for table, make_body in raw_tables:
        id_column = next(iter(table.columns))
        rows = enumerate(_rows(rng, table, table.columns, 80))
        append_table_rows(
            data_dir,
            table,
            [row | {id_column: n, "body": make_body()} for n, row in rows],
        )


def _rows(
    rng: random.Random, table: Table, required_columns, num_rows: int
) -> list[dict]:
    schema = StructType.fromDDL(table.ddl)
    return [
        {
            f.name: _value(rng, f.name, f.dataType, f.name in required_columns)
            for f in schema
        }
        for _ in range(num_rows)
    ]


def _value(rng: random.Random, name: str, data_type: DataType, required: bool = False):
    if not required and rng.random() < 0.12:
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: _value(rng, field.name, field.dataType) for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [
            _value(rng, name, data_type.elementType) for _ in range(rng.randrange(4))
        ]
    type_name = data_type.simpleString()
    return rng.choice(
        _VALUES_BY_COLUMN.get(f"{name} {type_name}", _VALUES_BY_TYPE[type_name])
    )


def _random_body(rng: random.Random, template: dict) -> str:
    text = json.dumps(_random_json(rng, template), indent=rng.choice([None, 1]))
    return text if rng.random() < 0.9 else text[:-1]


def _random_json(rng: random.Random, template):
    if rng.random() < 0.06:
        return None
    if isinstance(template, dict):
        return {
            key: _random_json(rng, child)
            for key, child in template.items()
            if rng.random() < 0.95
        }
    if isinstance(template, list):
        return [_random_json(rng, template[0]) for _ in range(rng.randrange(4))]
    return rng.choice(template)


def _random_sheet(rng: random.Random) -> str:
    columns = rng.sample(
        ["A", "B", "D", "D1", "D1", "D2", "D3", "F1", "F2", "F3", "F39", ""], 10
    )
    lines = [
        ";".join(["Wahl", "Wahlkreisnr.", "Wahlkreisname", *columns])
    ] * rng.randrange(3)
    for _ in range(rng.randrange(7)):
        leading_cells = [
            "L",
            rng.choice(["0", "00", "1", '"1"', "2", ""]),
            rng.choice(['"a;""b"""', ""]),
        ]
        cells = rng.choices(
            ["0", "5", " 5 ", '"7"', "-2", "+3", "", "-", "x", "X", "1.0"], k=11
        )
        lines.append(
            ";".join([*leading_cells, *cells][: rng.choice([0, 2, 8, 13, 13, 13, 14])])
        )
    preamble = rng.choices(["", "Wahlergebnis;", ";;"], k=rng.randrange(3))
    return rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(
        [*preamble, *lines]
    )
