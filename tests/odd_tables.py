"""Small input tables covering edge cases: nulls, blanks, ties, duplicates, hot keys and unusual Unicode.

All values, including the malformed CSV lines and JSON payloads, are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from starhouse.sources import feeds

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# U+FF5E sorts before U+1F697 by code point, but after it in UTF-16.
NAMES = [
    None,
    None,
    "",
    " ",
    "Acme",
    "acme",
    " Acme  ",
    "Café",
    "Café",
    "～",
    "\U0001f697",
    "NULL",
]
NAMES += [
    'Say "hi", ok',
    "two\nlines",
    "cr\rand\r\ncrlf",
    "back\\slash\\",
    "\t",
    "#1",
    "long " * 300,
]
BRANCHES = [
    None,
    "",
    " ",
    "b1",
    "B1 ",
    "～",
    "\U0001f697",
    *[f"B{n}" for n in range(1, 12)],
]
DEALERS = [None, "", "d1", "D1 ", *[f"D{n}" for n in range(2, 14)], *["D1"] * 8]
MODELS = [
    None,
    "",
    "-",
    "-M0",
    "Bex",
    "Ara-M2-X",
    "Ara–M3",
    "ara-M1",
    " Ara-M1",
    "Cyr-M9",
    *["Ara-M1"] * 5,
]
DATE_IDS = [
    None,
    "",
    "DT20221231",
    "DT20230101",
    "DT202302",
    "DT20230215",
    "DT20230331",
    "DT20230331 ",
    "DT20230401",
]
TERRITORIES = [None, "", "North", "North", "north", "South"]
BATCHES = [-1, 0, 7]
MEASURES = [None, 0, -3, 1, 1, 2, 2, 7, 100, 100, 120, 50_000, 10**13]

# Year boundaries, a leap day, and midnights that fall in a DST gap in the test time zone.
DAYS = [
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 1, 2),
    date(2023, 1, 28),
    date(2023, 1, 29),
    date(2023, 7, 1),
]
DAYS += [
    date(2023, 9, 3),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 9, 8),
    date(2024, 11, 5),
]

CSV_FIELDS = [
    "",
    '""',
    "B1",
    " B1 ",
    '"a,b"',
    '"say ""hi"""',
    '""""',
    "\U0001f697",
    "x\ny",
    "\\",
    "#",
]
MALFORMED_CSV_FIELDS = ['"open', 'mid"dle', '"a" ', '"a""', "a,b"]
CSV_NUMBERS = [
    "",
    '""',
    "0",
    "-0",
    "007",
    "12",
    '"-5"',
    "9" * 18,
    "9" * 19,
    "1.5",
    " 1",
    "+1",
    "-",
    "٣",
    "1\n",
]
AMOUNTS = [
    None,
    "",
    " ",
    "1",
    "-0.5",
    " 45,542.00 ",
    "1,23",
    "1234,567",
    "1.234",
    ".5",
    "5.",
]
AMOUNTS += ["1e3", "n/a", "+1", "1\n"]
AMOUNTS += [
    "9" * 15 + ".99",
    "9" * 16,
    "999,999,999,999,999",
    "1,000,000,000,000,000",
    "٣",
    "\t1",
    "0,001",
]
SOLD_ON = [
    None,
    "",
    " 2023-03-03 ",
    "29/02/2024",
    "29/02/2023",
    "2024-1-5",
    "1899-12-31",
    "01/01/1900",
    "0000-01-01",
]
SOLD_ON += [
    "9999-12-31",
    "2023-13-01",
    "03/09/2023",
    "2023-03-03\n",
    "2023-03-03 10:00",
    "2023/03/03",
    "pending",
]
QUANTITIES = [None, "", "2", " -3 ", "9" * 9, "9" * 10, "two", "2.0", "+2"]
JSON_NUMBERS = [
    "1",
    "250",
    "-7",
    "-0",
    "null",
    str(2**63 - 1),
    str(-(2**63)),
    str(2**63),
    "1.0",
    "1e2",
    '"5"',
    '""',
]
JSON_NUMBERS += ["true", "[1]", "{}"]
RAW_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "no json",
    '{"lines": [',
    '{"lines": []}',
]
RAW_PAYLOADS += [
    '{"lines": null}',
    '{"lines": {}}',
    '{"lines": [null]}',
    '{"lines": [{}, 1]}',
    '{"lines": [[{}]]}',
]
RAW_PAYLOADS += [
    '[{"lines": [{}]}]',
    "{'lines': [{}]}",
    '{"Lines": [{}]}',
    ' \n{"lines": [{"Revenue": "x"}]}',
]
RAW_PAYLOADS += [
    '{"lines": [{"revenue": 01}]}',
    '{"lines": [""]}',
    '{"lines": [{}], "unreadable": "a real field"}',
]
EXTRA_FIELDS = [
    {},
    {"rev": 2, "tags": ["a", None, 1.5, [True, {"deep": [[{"er": 1e300}]]}]]},
    {"rev": "3.0", "a.b": 1, "a": {"b": -2}, "": {"": []}},
    {'k"1: 2': "v\\", "Ö 7": '": 5, "', "x": "-1"},
]


def write_tables(folder, tables) -> str:
    """Write the input tables as Parquet under ``folder``. Tables missing from ``tables`` are written empty."""
    for name, schema in feeds.SCHEMAS.items():
        fields = [
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, schema.split(","))
        ]
        rows = [
            row if isinstance(row, dict) else dict(zip(dict(fields), row))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            feeds.location(folder, name),
            row_group_size=100,
        )
    return str(folder)


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    dimensions = {
        "stored_dim_branch": _make_dimension(rng, BRANCHES, NAMES),
        "stored_dim_dealer": _make_dimension(rng, DEALERS, NAMES),
        "stored_dim_date": [
            (key, surrogate_key)
            for key, _, surrogate_key in _make_dimension(rng, DATE_IDS, NAMES)
        ],
        "stored_dim_model": _make_dimension(
            rng, MODELS, [None, "", "Ara", "Bex", "wrong"]
        ),
    }
    return {
        "bronze_sales": _add_duplicates(rng, _make_sales(rng)),
        "dealer_changes": _add_duplicates(rng, _changes(rng)),
        "legacy_sales": _make_legacy_sales(rng),
        "landed_csv": _make_csv_lines(rng),
        "landed_json": _add_duplicates(rng, _make_messages(rng)),
        "stored_fact_sales": _add_duplicates(rng, _make_fact(rng, dimensions.values())),
        "stored_dealer_history": _make_history(rng),
        **dimensions,
    }


def make_minimal_tables() -> dict[str, list]:
    """Return one row per table, with every nullable column set to null."""
    ingest_metadata = {"batch_no": 1, "ingested_at": datetime(2024, 1, 1)}
    return {
        "bronze_sales": [{"sale_id": 1, **ingest_metadata}],
        "dealer_changes": [{"change_id": 1, **ingest_metadata}],
        "legacy_sales": [{"legacy_row_id": 1, **ingest_metadata}],
        "landed_csv": [{"line_id": 1, "file_name": "", **ingest_metadata}],
        "landed_json": [{"message_id": 1, **ingest_metadata}],
        "stored_fact_sales": [{}],
        "stored_dealer_history": [
            {"version_id": -2, "valid_from": datetime(2021, 1, 1), "is_current": False}
        ],
        **{
            f"stored_dim_{name}": [{f"dim_{name}_id": -2}]
            for name in ("branch", "dealer", "date", "model")
        },
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rng.choice(rows)] * 20
    return rng.sample(rows, len(rows))


def _random_timestamp(rng, days=DAYS):
    midnight = datetime.combine(rng.choice(days), datetime.min.time())
    return midnight + timedelta(microseconds=rng.choice([0, 0, 1, -1, 30 * 60 * 10**6]))


def _make_sales(rng):
    rows = []
    for sale_id in [-5, 2**40, *range(260)]:
        for batch_no in rng.sample(BATCHES, rng.choice([1, 1, 2, 3])):
            day = rng.choice(DAYS)
            ingest_ts = _random_timestamp(
                rng, [day + timedelta(days=rng.choice([-1, 0, 0, 14, 15, 30, 31]))]
            )
            ids = [rng.choice(pool) for pool in (BRANCHES, DEALERS, MODELS, DATE_IDS)]
            if rows and rng.random() < 0.3:
                ids = rng.choice(rows)[1:5]
            names = rng.choices(NAMES, k=2)
            measures = rng.choices(MEASURES, k=2)
            source = rng.choice([None, "", "web", "web", "fleet"])
            rows.append(
                (
                    sale_id,
                    *ids,
                    *names,
                    *measures,
                    rng.choice([day] * 9 + [None]),
                    source,
                    batch_no,
                    ingest_ts,
                )
            )
    return rows


def _changes(rng):
    return [
        (
            change_id,
            rng.choice([dealer for dealer in DEALERS if dealer != "D13"]),
            rng.choice(
                [None, "insert", "update", "update", "update", "delete", "DELETE"]
            ),
            rng.choice([None, "", "Acme", "Acme", "Acme", "acme"]),
            rng.choice(TERRITORIES),
            rng.choice(DEALERS[:17] + ["nobody"]),
            rng.choice([_random_timestamp(rng)] * 12 + [None]),
            rng.choice([0, 3, 3, 3, 7, 7]),
            _random_timestamp(rng),
        )
        for change_id in rng.sample(range(-5, 1000), 150)
    ]


def _make_legacy_sales(rng):
    pools = (
        BRANCHES + ["ßr"],
        DEALERS + ["  "],
        MODELS,
        NAMES,
        SOLD_ON,
        AMOUNTS,
        QUANTITIES,
        NAMES,
    )
    return [
        (row_id, *map(rng.choice, pools), _random_timestamp(rng))
        for row_id in range(150)
    ]


def _make_csv_lines(rng):
    lines = [
        None,
        "",
        " ",
        "branch_id,dealer_id",
        "branch_id",
        "Branch_id,a,b,c,d,e,1,2",
        ",,,,,,,",
        "a;b;c;d;e;f;1;2",
    ]
    lines.append('"' + 'q""' * 20_000 + '",,,,,,1,2')
    for _ in range(200):
        fields = rng.choices(
            CSV_FIELDS * 10 + MALFORMED_CSV_FIELDS, k=rng.choice([5, 6, 6, 6, 6, 6, 7])
        )
        lines.append(",".join(fields + rng.choices(CSV_NUMBERS + CSV_NUMBERS[:8], k=2)))
    return [
        (i, f"export_{i % 3}.csv", line, _random_timestamp(rng))
        for i, line in enumerate(lines + lines[:20])
    ]


def _make_messages(rng):
    payloads = list(RAW_PAYLOADS)
    for _ in range(120):
        header = {
            "branch_id": rng.choice(BRANCHES),
            "date_id": rng.choice(DATE_IDS),
            **rng.choice(EXTRA_FIELDS),
        }
        header["dealer"] = rng.choice(
            [None, {}, {"id": rng.choice(DEALERS), "name": rng.choice(NAMES), "ID": 1}]
        )
        lines = [
            '{{"model_id": {}, "revenue" : {}, "units_sold": {}}}'.format(
                json.dumps(rng.choice(MODELS)),
                *rng.choices(JSON_NUMBERS[:7] * 8 + JSON_NUMBERS, k=2),
            )
            for _ in range(rng.randint(1, 3))
        ]
        json_prefix = json.dumps(
            header, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )[:-1]
        payloads.append(f'{json_prefix}, "lines": [{", ".join(lines)}]}}')
    return [
        (message_id, payload, _random_timestamp(rng))
        for message_id, payload in enumerate(payloads)
    ]


def _make_dimension(rng, business_keys, attributes):
    surrogate_keys = rng.sample(
        [-1, 0, *range(1, 40), 2**33, 2**33 + 1], len(business_keys)
    )
    return [
        (rng.choice(business_keys), rng.choice(attributes), surrogate_key)
        for surrogate_key in surrogate_keys
    ]


def _make_fact(rng, dimensions):
    # Orphan foreign keys just above the max surrogate key would collide with new keys based on the dimension alone.
    surrogate_keys = [[row[-1] for row in rows] for rows in dimensions]
    pools = [
        [*keys, None, None, -1, max(keys) + 1, max(keys) + 2] for keys in surrogate_keys
    ]
    ratios = [None, 0.1, -0.0, 1e300, float("nan"), float("inf"), float("-inf")]
    return [
        (*rng.choices(MEASURES, k=2), rng.choice(ratios), *map(rng.choice, pools))
        for _ in range(400)
    ]


def _make_history(rng):
    days = [date(2019, 6, 1), date(2020, 1, 1), date(2020, 2, 1)]
    days += [date(2021, 5, 17), date(2022, 12, 1), date(2023, 1, 1)]
    return [
        (
            version_id,
            rng.choice(DEALERS),
            rng.choice([None, "Acme", "Acme", "Acme"]),
            rng.choice(TERRITORIES[:4]),
            _random_timestamp(rng, days),
            rng.choice(
                [None, _random_timestamp(rng, days), _random_timestamp(rng, days)]
            ),
            rng.random() < 0.4,
        )
        for version_id in rng.sample(range(-5, 500), 120)
    ]
