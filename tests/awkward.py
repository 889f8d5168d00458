"""Synthetic, deliberately corrupted tables covering the edge cases that the feeds allow.

Values are drawn from small pools, so ties, boundary values and nulls often coincide. The data is
skewed: one site and one group of duplicates each account for about a third of the rows.
"""

import random
from datetime import date, datetime, time, timedelta

from tests.builders import CSV_HEADER, CSV_LINE, at, make_delivery, make_delete_revision
from vaxtally.schema import AGE_BANDS, COUNT_COLUMNS, RECORD_COLUMNS

MAX_INT32 = 2**31 - 1
REGION_REGISTRY = [
    ("LOM", 3, "Lombardia"),
    ("SIC", 19, "Sicilia"),
    ("VAO", 1, "Valle d'Aosta"),
    ("XA", 21, "Provincia Brünn"),
    ("XB", 21, "Provincia Brann"),
]

_SUPPLIERS = [
    "A",
    "A",
    "A",
    "B",
    "B",
    "a",
    "",
    " A",
    "Né, Co",
    "Ne\u0301, Co",
    "Ａ",
    "😀",
    None,
]
_REGION_NAMES = [
    "LOMBARDIA",
    "\xa0Sicilia",
    "Regione Lobmardia",
    "provincia brunn",
    "Provincia Brxnn",
    "",
]
_COUNTS = [0, 0, 0, 1, 1, 2, 2, 5, 6, 10, 11, 50, 51, 700, -1, -4, None]
_BASE_DATES = [
    date(2021, 3, 31),
    date(2021, 12, 3),
    date(2021, 12, 29),
    date(2022, 2, 10),
]
_DELAYS = [timedelta(days) for days in (-2, 0, 0, 0, 1, 1, 7, 8, 28, 29, 95)]
_TIME_OFFSETS = [
    timedelta(minutes=mins, microseconds=us)
    for mins in (0, 30, 60, 1410)
    for us in (-1, 0, 0, 1)
]
_CSV_NUMBERS = [
    "0",
    "1",
    "2",
    "9",
    "-3",
    "007",
    "",
    '""',
    '"4"',
    " 5",
    "+5",
    "5.0",
    '"1,5"',
]
_CSV_NUMBERS += [
    "٣",
    "-",
    str(MAX_INT32),
    str(MAX_INT32 + 1),
    str(-MAX_INT32 - 1),
    "9" * 25,
]
_CSV_NUMBERS += ["3", "12"] * 25
_CSV_DATES = [
    "2021-02-29",
    "2020-02-29",
    "2021-6-1",
    "0000-01-01",
    "01/06/2021",
    "2021-06-01 ",
    "",
]
_CSV_DATES += ["2021-06-01", '"2021-06-02"'] * 10


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    records = [_random_record(rng, record_id) for record_id in range(-5, 1200)]
    revisions = [
        _random_revision(rng, revision_id, records) for revision_id in range(-3, 400)
    ]
    return {
        "vaccinations": _with_duplicates(rng, records),
        "vaccination_revisions": _with_duplicates(rng, revisions),
        "vaccination_files": [
            make_delivery(*indexed_file)
            for indexed_file in enumerate(_random_csv_files(rng))
        ],
        "sites": [_random_site(rng, site_id) for site_id in range(3, 40)],
        "population": [
            _random_district(rng, n, age_range)
            for n in range(20)
            for age_range in (*AGE_BANDS, "")
        ],
        "region_register": [
            {"region": region, "istat_regional_code": code, "region_name": name}
            for region, code, name in REGION_REGISTRY
        ],
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[7]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _maybe_replace(rng: random.Random, value, *replacements):
    return rng.choice(replacements) if rng.random() < 0.08 else value


def _random_date(rng: random.Random) -> date:
    return rng.choice(_BASE_DATES) + timedelta(
        rng.choice([0, 0, 1, 2, 3, rng.randrange(-60, 60)])
    )


def _random_record(rng: random.Random, record_id: int) -> dict:
    region, code, name = rng.choice(REGION_REGISTRY)
    day = _random_date(rng)
    counts = {column: rng.choice(_COUNTS) for column in COUNT_COLUMNS}
    if rng.random() < 0.01:
        counts = dict.fromkeys(COUNT_COLUMNS, rng.choice([MAX_INT32, -MAX_INT32 - 1]))
    midnight = at(datetime.combine(day, time()).isoformat())
    return {
        **counts,
        "record_id": record_id,
        "administration_date": _maybe_replace(rng, day, None),
        "supplier": rng.choice(["A", None] if region == "VAO" else _SUPPLIERS),
        "region": _maybe_replace(rng, region, None, "", "lom"),
        "age_range": _maybe_replace(
            rng, rng.choice(AGE_BANDS + ("0-12", "90+") * 3), None, "", "90 +"
        ),
        "previous_infection": 0 if region == "XB" else counts["previous_infection"],
        "istat_regional_code": _maybe_replace(rng, code, None, None, 99),
        "region_name": _maybe_replace(rng, name, None, *_REGION_NAMES),
        "site_id": _maybe_replace(
            rng, rng.choice([3, rng.randrange(14), rng.randrange(14)]), None
        ),
        "reported_at": midnight + rng.choice(_DELAYS) + rng.choice(_TIME_OFFSETS),
    }


def _random_revision(rng: random.Random, revision_id: int, records: list[dict]) -> dict:
    target_record = rng.choice(
        [records[7], rng.choice(records[:60]), rng.choice(records)]
    )
    record_id = _maybe_replace(rng, target_record["record_id"], 5001, 5002, 5003, 2**62)
    revised_at = (
        target_record["reported_at"]
        + rng.choice(_DELAYS)
        + rng.choice(_TIME_OFFSETS[:4])
    )
    delete_revision = make_delete_revision(revision_id, record_id, revised_at)
    if rng.random() < 0.3:
        return delete_revision
    return {
        **_random_record(rng, record_id),
        **delete_revision,
        "change_type": "upsert",
    }


def _random_csv_files(rng: random.Random) -> list[str | None]:
    edge_cases = [
        None,
        "",
        "\ufeff",
        "\n" + CSV_HEADER + "\n" + CSV_LINE,
        CSV_HEADER,
        CSV_HEADER + "\r",
        CSV_HEADER + ",Males\n" + CSV_LINE,
        CSV_HEADER.replace(",", ";") + "\n" + CSV_LINE,
        CSV_HEADER.replace("supplier", " supplier") + "\n" + CSV_LINE,
        f"{CSV_HEADER}\n\n\r\n \n,\n{CSV_LINE}\r\r\n\ufeff{CSV_LINE}\n{CSV_LINE}\r",
    ]
    files = [_random_csv_content(rng) for _ in range(25)]
    return edge_cases + files + [files[0]] * 12 + ["", None]


def _random_csv_content(rng: random.Random) -> str:
    column_names = [
        *RECORD_COLUMNS,
        *rng.sample(["note", "Note", "", "°C"], rng.randrange(4)),
    ]
    rng.shuffle(column_names)
    value_pools = {
        "administration_date": _CSV_DATES,
        "supplier": ["A", "B", '"Né, Co"', "", '""', " "],
        "region": ["LOM", "SIC", ""],
        "age_range": ["0-12", "90+", "20-29", '"30-39"', "70-79"],
        "region_name": ["Lombardia", "Sicilia", "Valle d'Aosta", ""],
    }
    lines = [
        ",".join(rng.choice([name, name.upper(), f'"{name}"']) for name in column_names)
    ]
    for _ in range(rng.choice([1, 2, 40])):
        fields = [
            rng.choice(value_pools.get(name, _CSV_NUMBERS)) for name in column_names
        ]
        lines.append(
            ",".join(_maybe_replace(rng, fields, [], fields[:5], [*fields, ""]))
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )


def _random_site(rng: random.Random, site_id: int) -> dict:
    successor_id = site_id + 1 if site_id < 22 else rng.choice([None, 99, 5])
    cyclic_successors = {30: 31, 31: 32, 32: 30, 33: 30, 34: 34}
    return {
        "site_id": site_id,
        "site_name": _maybe_replace(rng, f"Site {site_id % 9}", None),
        "site_type": rng.choice(["hub", "pharmacy", None]),
        "region": rng.choice(["LOM", "SIC", None]),
        "opened_on": _maybe_replace(rng, _random_date(rng), None),
        "closed_on": rng.choice([_random_date(rng), None]),
        "successor_id": cyclic_successors.get(site_id, successor_id),
    }


def _random_district(rng: random.Random, district_id: int, age_range: str) -> dict:
    return {
        "district_id": district_id,
        "age_range": age_range,
        "region": rng.choice(["LOM", "SIC", "ZZZ", "", None]),
        "site_id": rng.choice([3, 4, 5, 77, None]),
        "residents": rng.choice([4, 8, 20, 100, 3000, MAX_INT32, 0, -5, None]),
    }
