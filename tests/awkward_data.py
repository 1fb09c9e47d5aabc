"""Generators for small synthetic input tables with edge-case values."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from chalkmart.sources.layouts import STAGING_COLUMNS, SUBJECTS

_START_TIME = datetime(2026, 9, 1, tzinfo=UTC)

_TYPICAL_NUMBERS = "0 0 1 2 7 12 45 80 88 91 93 95 99 100".split()
_EDGE_CASE_NUMBERS = [
    *"-4 +7 007 101 -0 1,204 1,2,3 12.5 12.345 -0.004 99.995 999.995 .5 5. 94.945% 1000%".split(),
    *"94,2% % , . - * N/A <6 $5 (12) 1e1 1.2E+07 0x10 1_0 --1 1-2 1.2.3 NaN 5d ١٢".split(),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        " 12 ",
        "1 204",
        "\t12",
        "12\n",
        "\u00a012",
    ),
    *("9999999999999999.99", "-9999999999999999.99", "999999999.9", "", " ", None),
]
_CODES = [
    "01000000",
    "01000001",
    "01000002",
    "01000003",
    "02000000",
    "02000001",
    "03000000",
]
_EDGE_CASE_CODES = [
    "1000001",
    "01000001 ",
    " 01000002",
    "",
    " ",
    "0",
    "ab",
    "AB",
    "012345678",
    None,
]
_NAMES = [
    "Alder",
    "alder ",
    " ALDER",
    "Birch",
    "Élan",
    "élan",
    'Oak, "Old"\\',
    "\uffff",
    "𝒜",
    "",
]

# Maps each text column to its (typical values, edge-case values).
_VALUES_BY_COLUMN = {
    "sy": (
        ["2021", "2023", "2024", "2025", "2026"],
        [
            " 2026",
            "+02025",
            "2025 ",
            "2026.0",
            "n/a",
            "",
            "-2147483648",
            "0",
            "2,026",
            None,
        ],
    ),
    "org_code": (_CODES, _EDGE_CASE_CODES),
    "dist_code": (
        ["01000000", "02000000", "03000000"],
        [*_EDGE_CASE_CODES, "09000000"],
    ),
    "org_name": (_NAMES, ["x" * 201, "𝒜" * 200]),
    "dist_name": (_NAMES, [None]),
    "district_and_school": (_NAMES, [None]),
    "org_type": (["School", "School", "School", "District"], ["SCHOOL", None]),
    "stu_grp": (
        ["All Students", "All Students", "Girls"],
        [" all STUDENTS ", "GIRLS", "", None],
    ),
    "attend_period": (["Full Year", "Midyear"], ["Midyear ", None]),
    "jobclass_cat": (["All", "Office"], ["all", "", None]),
    "jobclass": (["All", "Clerk"], ["All ", None]),
    "ind_cat": (["Spending Per Pupil", "Pay"], [None]),
    "ind_subcat": (
        ["Total Expenditures", "Meals", "Books"],
        ["TOTAL EXPENDITURES", None],
    ),
    "ind_value_type": (["Amount", "Amount", "Percent"], [None]),
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, including nulls, duplicate rows and duplicate keys."""
    rng = random.Random(seed)
    files = _files(rng)
    return {
        **{
            f"stg_{subject}": _add_duplicates(rng, _random_rows(rng, subject, 250))
            for subject in SUBJECTS
        },
        "enrollment_releases": _add_duplicates(rng, _random_releases(rng)),
        "attendance_updates": _add_duplicates(rng, _random_updates(rng)),
        "access_grants": _random_grants(rng),
        "dq_rules": _random_rules(rng),
        "landing_files": files,
        "landing_lines": _random_lines(rng, files),
    }


def _random_cell(rng: random.Random, column: str) -> str | None:
    typical, edge_cases = _VALUES_BY_COLUMN.get(
        column, (_TYPICAL_NUMBERS, _EDGE_CASE_NUMBERS)
    )
    return rng.choice(edge_cases if rng.random() < 0.2 else typical)


def _random_rows(rng: random.Random, subject: str, count: int) -> list[dict]:
    return [
        {name: _random_cell(rng, name) for name in STAGING_COLUMNS[subject]}
        for _ in range(count)
    ]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime:
    return _START_TIME + timedelta(
        days=rng.randrange(4), microseconds=rng.choice([-1, 0, 0, 1])
    )


def _random_update_org_code(rng: random.Random, row: dict) -> str | None:
    return rng.choice([row["org_code"]] * 6 + ["00000009", "04000001"])


def _random_releases(rng: random.Random) -> list[dict]:
    return [
        row
        | {
            "released_at": _START_TIME + timedelta(days=rng.randrange(3)),
            "sy": rng.choice(["2025", " 2025", "2027", "x"]),
            "org_code": _random_update_org_code(rng, row),
        }
        for row in _random_rows(rng, "enrollment", 80)
    ]


def _random_updates(rng: random.Random) -> list[dict]:
    return [
        row
        | {
            "update_id": update_id,
            "revised_at": None if rng.random() < 0.2 else _random_timestamp(rng),
            "received_at": _random_timestamp(rng),
            "is_withdrawn": rng.choice([False, False, None, True]),
            "sy": rng.choice([row["sy"], "2026", "2027"]),
            "stu_grp": rng.choice([row["stu_grp"]] * 5 + ["Boys"]),
            "org_code": _random_update_org_code(rng, row),
        }
        for update_id, row in enumerate(_random_rows(rng, "attendance", 250))
    ]


def _random_grants(rng: random.Random) -> list[dict]:
    return [
        {
            "grant_id": grant_id,
            "user_name": f"user{rng.randrange(4)}",
            "access_level": rng.choice(
                ["school", "school", "district", "DISTRICT", None]
            ),
            "scope_code": _random_cell(rng, "org_code"),
        }
        for grant_id in range(50)
    ]


def _random_rules(rng: random.Random) -> list[dict]:
    bounds = [
        None,
        None,
        Decimal(0),
        Decimal(12),
        Decimal("12.35"),
        Decimal(100),
        Decimal(-1),
    ]
    rules = []
    for rule_id in range(60):
        subject = rng.choice(SUBJECTS)
        columns = STAGING_COLUMNS[subject]
        filter_column = rng.choice(
            [None, None, None, "sy", "org_type", "dist_code", "SY"]
        )
        rules.append(
            {
                "rule_id": rule_id,
                "check_name": f"rule {rule_id // 2}",
                "subject": rng.choice([subject] * 9 + [subject.upper()]),
                "column_name": rng.choice([*columns[:10], "no such column"]),
                "min_value": rng.choice(bounds),
                "max_value": rng.choice(bounds),
                "min_exclusive": rng.choice([True, False, None]),
                "filter_column": filter_column,
                "filter_text": _random_cell(rng, filter_column or "sy"),
            }
        )
    return rules


def _files(rng: random.Random) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "file_name": f"delivery{rng.randrange(80)}.csv",
            "subject": rng.choice([*SUBJECTS * 3, "Attendance", None]),
            "received_at": _random_timestamp(rng),
        }
        for file_id in range(40)
    ]


def _random_lines(rng: random.Random, files: list[dict]) -> list[dict]:
    """Generate CSV lines for all but the first file, plus orphan lines for an unlisted file."""
    lines = []
    for file in [*files[1:], {"file_id": 999, "subject": "attendance"}]:
        subject = file["subject"] if file["subject"] in SUBJECTS else "attendance"
        columns = [
            rng.choice([name, name.upper()]) for name in STAGING_COLUMNS[subject]
        ]
        header = rng.choice(["", "\ufeff"]) + _format_csv_record(rng, columns)
        records = [
            _format_csv_record(rng, row.values())
            for row in _random_rows(rng, subject, 15)
        ]
        for line_no, text in enumerate([header, *records, header], start=1):
            malformed = [
                "",
                f"{text},",
                f'{text}"',
                f'"{text}',
                text[:-9],
                text.replace(",", ";"),
            ]
            text = rng.choice(malformed) if rng.random() < 0.15 else text
            lines.append(
                {"file_id": file["file_id"], "line_no": line_no, "line_text": text}
            )
    rng.shuffle(lines)
    return lines


def _format_csv_record(rng: random.Random, fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    return buffer.getvalue().replace("\r", "").replace("\n", "")
