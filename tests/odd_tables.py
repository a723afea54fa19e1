"""Small input tables with a hot key and edge-case rows.

All records, names and malformed lines are synthetic test data.
"""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa

from cohortwise.plans.profiles_sql import NUMERIC_COLUMNS, TEXT_COLUMNS
from cohortwise.sources.tables import STREAM_SCHEMAS, STUDENT_RECORD
from tests.support import table

STUDENTS_SCHEMA = f"student_id bigint, {STUDENT_RECORD}"
PROTOTYPES_SCHEMA = f"prototype_id bigint, {STUDENT_RECORD}"
HOT_STUDENT_ID = 2**40
HEADER = "school;studytime;absences;G1;G2;G3;note"

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "Yes",
    "it's",
    'a,"b"',
    "c:\\d",
    "${x}{y}",
    "e\nf",
    "\uff5e",
    "\U0001f600",
]
NUMERIC_STRINGS = [
    " 12",
    "+12",
    "012",
    "12.",
    ".5",
    "1e1",
    "-0",
    "1e308",
    "-1e308",
    None,
]
UNPARSEABLE_NUMBERS = [
    "",
    "NA",
    "NaN",
    "inf",
    "1e999",
    "12,5",
    "3d",
    "2f",
    "0x1A",
    "1_0",
    "\uff11",
    "7\n",
    ".",
]

_START = datetime(2025, 9, 1)


def make_student(student_id: int, **values) -> dict:
    """Build a student record with default scoring fields. Other columns are null unless set in ``values``."""
    return {
        "student_id": student_id,
        "studytime": 2,
        "absences": 4,
        "g1": 10,
        "g2": 11,
        "g3": 12,
    } | values


def roster_lines(files: dict[int, list[str]]) -> pa.Table:
    rows = []
    for file_id, lines in files.items():
        offset = 0
        for line in lines:
            rows.append((file_id, offset, line))
            offset += len(line.encode()) + 1
    random.Random(0).shuffle(rows)
    return table(STREAM_SCHEMAS["roster_lines"], rows)


def _record(rng: random.Random) -> dict:
    base_grade = rng.randint(2, 19)
    record = {name: rng.randint(1, 5) for name in NUMERIC_COLUMNS}
    record |= {name: rng.choice(["yes", "no"]) for name in TEXT_COLUMNS}
    record |= {name: base_grade + rng.randint(-3, 3) for name in ("g1", "g2", "g3")}
    record |= {
        "school": rng.choice(["big", "big", "big", "Big", "big ", "small", ""]),
        "studytime": rng.randint(0, 6),
        "absences": rng.choice(
            [-1, 0, 0, 2, 5, rng.randint(0, 90), rng.randint(40, 90)]
        ),
        "guardian": rng.choice(EDGE_CASE_STRINGS),
        "reason": f"reason {rng.randint(1, 250)}",
        "traveltime": 3,
        "fedu": None,
        "nursery": None,
    }
    return {
        name: None if rng.random() < 0.04 else value for name, value in record.items()
    }


def _random_timestamp(rng: random.Random, nullable: bool = True) -> datetime | None:
    return (
        None
        if nullable and rng.random() < 0.05
        else _START + timedelta(days=rng.randint(0, 70))
    )


def _random_student_id(rng: random.Random) -> int | None:
    return (
        HOT_STUDENT_ID
        if rng.random() < 0.35
        else rng.choice([None, -1, 9999, *range(1, 25)])
    )


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 40
    rng.shuffle(rows)
    return rows


def _make_updates(rng: random.Random) -> list[tuple]:
    def raw_number(high: int) -> str | None:
        return (
            rng.choice(NUMERIC_STRINGS + UNPARSEABLE_NUMBERS)
            if rng.random() < 0.2
            else str(rng.randint(0, high))
        )

    rows = [
        (0, 5, _START, _START, None, "big", "4", "-1e308", "1e308", "1e308", "1", None)
    ]
    for update_id in range(1, 250):
        timestamps = (_random_timestamp(rng), _random_timestamp(rng, nullable=False))
        withdrawn = rng.choice([True, None, *[False] * 6])
        school = rng.choice(["big", "", None])
        max_grade = rng.choice([8, 30])
        numbers = (
            raw_number(5),
            raw_number(90),
            raw_number(max_grade),
            raw_number(max_grade),
            raw_number(max_grade),
        )
        rows.append(
            (
                update_id,
                _random_student_id(rng),
                *timestamps,
                withdrawn,
                school,
                *numbers,
                None,
            )
        )
    return _add_duplicates(rng, rows)


def _make_class_files(rng: random.Random) -> dict[int, list[str]]:
    def make_line() -> str:
        grades = ";".join(str(rng.randint(0, 20)) for _ in range(3))
        note = rng.choice(["", "NA", "12", "12.0", '"a;b"', '"say ""hi"""', '""', " x"])
        return f"{rng.choice(['N', 'S'])};{rng.randint(1, 4)};{rng.randint(0, 60)};{grades};{note}"

    malformed_lines = [
        'N;1;"2;3;4;5;x',
        'N;1;2"3;4;5;6;x',
        'N;"1"2;3;4;5;6',
        "N;1;2;3;4;5;x;extra",
        "N;1",
        ";",
    ]
    long_note = 'S;" 2";"3.";1e1;+7;007;"' + 'x;""' * 20_000 + '"'
    return {
        1: [
            "",
            "  ",
            HEADER,
            *(make_line() for _ in range(90)),
            "",
            *malformed_lines,
            long_note,
        ],
        2: [
            f"\ufeff{HEADER}\r",
            *(f"{make_line()}\r" for _ in range(12)),
            "\r",
            HEADER,
        ],
        3: [
            '"G3";"G2";G1;G3;absences;studytime;"a;""b";',
            "1;2;3;x;0;4;y;z",
            "5;6;7;y;0;1;;",
            "9;9;8;;0;2",
        ],
        4: [HEADER],
        5: ["", " "],
        6: [f'"{HEADER}', make_line()],
        7: [HEADER.lower(), make_line()],
        8: [HEADER.replace(";", ","), "N,1,2,3,4,5,x"],
        9: [HEADER, "N;;1;2;3;4;", "N;absent;1;2;3;4;", "S;;1;2;3;4;"],
        10: [HEADER, *["N;2;0.1;10;10;10;x"] * 4],
        11: [HEADER, malformed_lines[0]],
        12: [HEADER, *["N;1;0;5;5;5;", "S;4;9;18;18;18;"] * 3],
        13: [HEADER, *[";;;;;7;"] * 3],
        14: [HEADER, *(make_line() for _ in range(9))],
    }


def _make_embeddings(rng: random.Random) -> list[tuple]:
    rows = [
        ([rng.gauss(label % 3, 1) for _ in range(4)], label)
        for label in [0] * 30 + [*range(1, 21)] * 2
    ]
    rows += [
        rows[0],
        (rows[0][0], 1),
        ([9.0] * 4, 50),
        ([7.0] * 4, 51),
        ([7.0] * 4, 51),
        ([7.0] * 4, 52),
    ]
    rows += [([], 0), (None, 0), ([1.0] * 3, 0), ([1.0] * 4, None)]
    rows += [([1.0, 2.0, 3.0, value], 0) for value in (None, math.nan, math.inf)]
    return [(vec_id, *row) for vec_id, row in enumerate(rows)]


def build_tables() -> dict[str, pa.Table]:
    rng = random.Random(1)
    records = [_record(rng) for _ in range(230)]
    records += [records[0]] * 9 + [{}]
    new_students = [
        _record(rng) | {"sex": rng.choice(["no", "other"]), "absences": 9 * n}
        for n in range(30)
    ]
    prototype_records = [_record(rng) | {"sex": "any"} for _ in range(3)]
    parents = {
        "leaf": "a",
        "a": "b",
        "b": "c",
        "c": "d",
        "d": "e",
        "e": None,
        "self": "self",
    }
    parents |= {
        "x": "y",
        "y": "z",
        "z": "x",
        "into": "x",
        "orphan": "unlisted",
        "unused": "e",
    }
    concepts = [
        "leaf",
        "b",
        "self",
        "y",
        "into",
        "orphan",
        "unlisted",
        "Leaf",
        "",
        None,
    ]
    degrees = [
        0.0,
        1.0,
        -0.1,
        1.5,
        math.nan,
        math.inf,
        None,
        1e-30,
        *(n / 40 for n in range(1, 20)),
    ]
    roster_names = {
        1: "a",
        2: "b",
        3: "b",
        4: "b",
        6: "c",
        9: "B",
        10: "d",
        11: "d",
        12: "d",
        99: "a",
    }

    def make_fact(fact_id: int) -> tuple:
        return (
            fact_id,
            _random_student_id(rng),
            rng.choice(concepts),
            rng.choice(degrees),
            _random_timestamp(rng),
        )

    rows_by_table = {
        "new_students": [
            {"student_id": n + 235} | record for n, record in enumerate(new_students)
        ],
        "student_updates": _make_updates(rng),
        "student_facts": _add_duplicates(
            rng, [make_fact(fact_id) for fact_id in range(300)]
        ),
        "advice_requests": _add_duplicates(
            rng,
            [
                (n, _random_student_id(rng), _random_timestamp(rng, nullable=False))
                for n in range(150)
            ],
        ),
        "roster_files": [
            (n, name, None if n in (1, 12) else _START)
            for n, name in roster_names.items()
        ],
        "concepts": [(concept, parent, "is-a") for concept, parent in parents.items()],
        "fuzzy_sets": [
            ("weak", "gpa", "left", 0.3, 0.6, None),
            ("Weak", "gpa", "right", 0.5, 0.5, math.nan),
            ("busy", "workload", "triangle", 0.0, 0.0, 0.7),
            ("away", "attendance", "triangle", 0.4, 1.2, 0.9),
            ("gpa", "workload", "left", 0.8, 0.2, None),
            ("no_end", "gpa", "triangle", 0.1, 0.2, None),
            ("bell", "gpa", "bell", 0.1, 0.2, 0.3),
            ("far", "commute", "left", 0.1, 0.2, None),
        ],
        "advice_rules": [
            (position, rule_base, rule_id, None, *rule)
            for position, (rule_base, rule_id, *rule) in enumerate(
                [
                    (
                        "mixed",
                        "last",
                        "AND(Risk, NOT(OR(leaf, Weak)))",
                        "Help",
                        0.9,
                        "final",
                    ),
                    ("mixed", "deep", "OR( b , unknown )", "Risk", 1.3, "intermediate"),
                    ("mixed", "shallow", "AND (weak)", "Risk", 0.5, "intermediate"),
                    (
                        "mixed",
                        "first",
                        "AND(away, NOT(busy), gpa)",
                        "b",
                        0.8,
                        "intermediate",
                    ),
                    ("mixed", "never", "workload", "it's over", -0.3, "final"),
                    ("Mixed", "own", "OR(Risk, attendance)", "weak", 0.4, "final"),
                    ("quiet", "only", "weak", "Risk", 1.0, "intermediate"),
                    ("loop", "self", "OR(Risk, weak)", "Risk", 1.0, "final"),
                ]
            )
        ],
    }
    student_ids = [HOT_STUDENT_ID, *range(1, len(records))]
    prototypes = zip(
        [9, 3, 2**35, 12, 5], [*prototype_records, prototype_records[0], {}]
    )
    return {
        name: table(STREAM_SCHEMAS[name], rows) for name, rows in rows_by_table.items()
    } | {
        "students": table(
            STUDENTS_SCHEMA,
            [{"student_id": n} | record for n, record in zip(student_ids, records)],
        ),
        "prototypes": table(
            PROTOTYPES_SCHEMA,
            [{"prototype_id": n} | record for n, record in prototypes],
        ),
        "roster_lines": roster_lines(_make_class_files(rng)),
        "embeddings": table(
            "vec_id bigint, embedding array<float>, label int", _make_embeddings(rng)
        ),
    }
