"""Small tables of edge-case values: nulls, NaN, infinities, ties, duplicates and malformed text.

All names, scores and corrupt files are synthetic test data.
"""

from __future__ import annotations

import unicodedata
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

from cartilha.functions.text import MISSING_MARKERS
from cartilha.rules import COMPUTED_STATUS
from cartilha.sources import tables
from cartilha.sources.raw import (
    MUNICIPAL_TARGET_FILES,
    MUNICIPALITY_FILES,
    STATE_FILES,
    STUDENT_FILES,
)
from tests.support.raw_files import build_csv_file, workbook

START_TIME = datetime(2026, 10, 19)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
LONG_NAME = "Vila " + " e ".join(f"Distrito {number}" for number in range(200))

MUNICIPALITY_CODES = [1_100_000 + number for number in range(14)]
REFERENCED_MUNICIPALITY_CODES = [
    *MUNICIPALITY_CODES[:12],
    *[MUNICIPALITY_CODES[0]] * 7,
    9_999_999,
    None,
]
STATES = ["JA", "JA", "OR", "TB", "ja", "JA ", "XX", "", None]
MUNICIPALITY_NAMES = [
    "São Bento",
    "Sao Bento",
    "São Bentos",
    "Água Boa d'Oeste",
    "Ipê",
    "Ipu",
    "Itu",
    LONG_NAME,
    "--",
    "",
    None,
]
YEARS = [2022, 2024, 2024, 2025, 2025, None]
FLAGS = [1, 1, 1, 1, 1, 1, 1, 0, 9, None]
SCORES = [
    743.0,
    742.75,
    742.5,
    743.5,
    700.25,
    790.0,
    0.0,
    1000.0,
    -1.0,
    1200.5,
    nan,
    None,
]
NUMERIC_STRINGS = [
    "1100001",
    " 1100002\t",
    f"{NO_BREAK_SPACE}01100003.0",
    "9999999",
    "999999",
    "+1100001",
    "-7",
    "7.00",
    "743,5",
    "742.5",
    "1.043,5",
    "7.52e2",
    "2,1E+07",
    "1e999",
    ".5",
    "5.",
    ".",
    ".0",
    "741d",
    "inf",
    "１２",
    "12\n",
    "2147483648",
    "9223372036854775807",
    "9223372036854775808",
    " NA ",
    "  ",
    None,
    *MISSING_MARKERS[:4],
]


def generate_edge_case_tables(seed: int = 7) -> dict[tables.Table, list[tuple]]:
    random = Random(seed)
    pick = random.choice
    statuses = [
        *COMPUTED_STATUS.labels * 3,
        "Sem Dados ",
        "sem dados",
        "",
        "\U0001f600",
        "￮",
        None,
    ]
    name_variants = [
        *MUNICIPALITY_NAMES,
        "SAO  BENTO",
        "agua-boa D’OESTE",
        unicodedata.normalize("NFD", "Ipê"),
        "São Bnto",
        "Sã Bnto",
        "Ip",
        "I",
        "Agua Bao d Oeste",
        "Lugar Nenhum",
        LONG_NAME.replace("Distrito 150", "Distrto 15"),
    ]
    return {
        tables.STUDENTS: _generate_students(random),
        tables.MUNICIPALITIES: [
            (
                order,
                pick([*MUNICIPALITY_CODES, None]),
                pick(MUNICIPALITY_NAMES),
                pick(STATES),
                pick(SCORES),
                _random_percentage(random),
            )
            for order in random.sample(range(-50, 500), 45)
        ],
        tables.STATES: [
            ("JA", "Jacarandá", "Norte", 750.0, 55.0),
            ("OR", "Ourinhal", "Norte", nan, None),
            ("TB", None, None, 700.0, 20.0),
            ("ZZ", "Zabelê", "Sul", None, nan),
        ],
        tables.MUNICIPAL_TARGETS: [
            (
                pick([None, code]),
                pick([*YEARS, 2030]),
                _random_percentage(random),
                pick(name_variants),
                pick(STATES),
            )
            for code in random.choices(REFERENCED_MUNICIPALITY_CODES, k=300)
        ],
        tables.STATE_TARGETS: [
            (pick([*STATES, "TOTAL"]), pick(YEARS), _random_percentage(random))
            for _ in range(25)
        ],
        tables.EVENTS: generate_edge_case_events(random),
        tables.TEXT_STUDENTS: [
            (
                order,
                *_random_numeric_strings(random, 3),
                name,
                pick([*STATES, "na", "NA"]),
                *_random_numeric_strings(random, 2),
            )
            for order, name in enumerate(
                random.choices(
                    [*name_variants, f" A{NO_BREAK_SPACE}\t b ", "nan"], k=250
                )
            )
        ],
        tables.RAW_ARCHIVE: [
            (path, source, START_TIME + timedelta(hours=random.randrange(6)), content)
            for source, path, content in _build_raw_file_rows()
        ],
        tables.GOLD_EDITIONS: [
            *[
                (
                    pick(REFERENCED_MUNICIPALITY_CODES),
                    pick(MUNICIPALITY_NAMES),
                    pick(STATES),
                    count,
                    pick(SCORES),
                    pick(statuses),
                    year,
                )
                for year in random.choices(
                    [2013, 2014, 2015, 2020, 2021, 2022, 2022, None], k=80
                )
                for count in random.choices([0, 87, 2_200_000, -1, None], k=3)
            ],
            *[
                (code, "Ipu", "JA", 5, nan, "Sem Dados", year)
                for code in (MUNICIPALITY_CODES[0], None)
                for year in (2017, 2018)
            ],
            (MUNICIPALITY_CODES[1], "Itu", None, 1, -inf, "Sem Dados", 2016),
        ],
        tables.EXTERNAL_INDICATORS: [
            (
                order,
                pick(MUNICIPALITY_NAMES),
                pick(NUMERIC_STRINGS),
                pick(NUMERIC_STRINGS),
            )
            for order in [2**63 - 1, -(2**63), *random.sample(range(10**12), 120)]
        ],
    }


def generate_edge_case_events(random: Random, count: int = 500) -> list[tuple]:
    """Generate out-of-order events, including many duplicates and corrections and some very late arrivals."""
    pick = random.choice
    delays = [
        timedelta(hours=1, microseconds=1),
        *[timedelta(hours=hours) for hours in (-2, 0, 1, 700)],
    ]
    events = []
    for index in random.sample(range(count), count):
        arrival_time = START_TIME + timedelta(minutes=30 * (index // 25))
        event_time = pick([None, *[arrival_time - delay for delay in delays]])
        student_key = (pick([*range(60), None]), pick([2025, 2026, 2026, None]))
        score = (
            pick([inf, -inf, 2.0**40])
            if random.random() < 0.05
            else _random_score(random)
        )
        payload = (
            pick(REFERENCED_MUNICIPALITY_CODES),
            pick([1, 2, None]),
            pick(FLAGS),
            score,
        )
        events.append(
            (
                index * 1000 - 5000,
                random.randrange(count),
                arrival_time,
                event_time,
                *student_key,
                *payload,
            )
        )
    return events


def _generate_students(random: Random) -> list[tuple]:
    pick = random.choice

    def make_row(score: float | None) -> tuple:
        school_fields = (
            pick(REFERENCED_MUNICIPALITY_CODES),
            pick([1, 2, 3, None]),
            pick([2, 3, 3, 4, None]),
            pick([1, 1, 2, None]),
        )
        student_key = (pick([*range(250), *[None] * 9]), pick(YEARS))
        return (
            *student_key,
            *school_fields,
            pick(FLAGS),
            score,
            pick([1, 2, 5]),
            "2026-01-01",
        )

    rows = [make_row(_random_score(random)) for _ in range(1200)] + [
        make_row(score) for score in (inf, 2.0**40, inf, 2.0**40)
    ]
    just_below_cutoff_row = (
        900,
        2025,
        MUNICIPALITY_CODES[12],
        1,
        3,
        1,
        1,
        742.996,
        5,
        "2026-01-01",
    )
    return [*rows, *rows[:40], just_below_cutoff_row]


def _random_score(random: Random) -> float | None:
    return (
        random.choice(SCORES)
        if random.random() < 0.25
        else 743 + random.randint(-300, 300) / 4
    )


def _random_numeric_strings(random: Random, count: int) -> list[str | None]:
    return random.choices(NUMERIC_STRINGS, k=count)


def _random_percentage(random: Random) -> float | None:
    return random.choice([0.0, 50.0, 62.5, 100.0, 140.0, -1.0, nan, None])


def _build_raw_file_rows() -> list[tuple[str, str, bytes]]:
    header = ";".join(STUDENT_FILES.header)
    valid_line = "1;2026;1100000;7;1;750.5;"
    student_files = {
        "raw/a/plain.csv": build_csv_file(
            STUDENT_FILES,
            valid_line,
            valid_line,
            "",
            " ",
            header,
            "2;2026;1100001",
            '3;2026;"1100001";anexa;1;743,5;"marcou ""não sei""; saiu"',
            '4;99999999999;+1100001;007;1;"NA"; pasta 3\\B, 5" ',
            ';2026;1100001;7;1;nan;"' + "muito longa; " * 20_000 + '"',
            '6;2026;NA;7;0;"";"\\"',
            '7;2026;1100002;7;1;1e3;"aberta; sem fim',
        ),
        "raw/a/windows.csv": build_csv_file(
            STUDENT_FILES,
            valid_line,
            "",
            '8;2026;1100002;7;1;;"ç;\x85"',
            line_end="\r\n",
        ),
        "raw/a/no_final_line_end.csv": build_csv_file(STUDENT_FILES, valid_line)[:-1],
        "raw/a/semana=1/São João + 100%25 [cópia]: {1}.csv": build_csv_file(
            STUDENT_FILES, valid_line
        ),
        "/../_hidden//.file": build_csv_file(STUDENT_FILES, valid_line),
        "raw/a/header_only.csv": build_csv_file(STUDENT_FILES),
        "raw/a/empty.csv": b"",
        "raw/a/error_page.csv": b"<html>Sess\xe3o expirada</html>\n",
        "raw/a/surplus_empty_field.csv": build_csv_file(
            STUDENT_FILES, valid_line, valid_line + ";"
        ),
        "raw/a/blank_first_line.csv": b"\n" + build_csv_file(STUDENT_FILES, valid_line),
        "raw/a/longer_header.csv": f"{header};EXTRA\n{valid_line}\n".encode(),
        "raw/a/lower_case_header.csv": build_csv_file(
            STUDENT_FILES, valid_line
        ).lower(),
        "raw/a/byte_order_mark.csv": b"\xef\xbb\xbf"
        + build_csv_file(STUDENT_FILES, valid_line),
        "raw/a/damaged.csv.gz": b"not compressed at all",
    }
    municipality_files = {
        "raw/m/b.csv": build_csv_file(
            MUNICIPALITY_FILES, "1100000;Segunda;OR;700;1", ";Sem Código;JA;NA;NA"
        ),
        "raw/m/B.csv": build_csv_file(
            MUNICIPALITY_FILES,
            '1100000;" São; Bento ";JA;743;55.5',
            "1100001;Ipê;NA;743,5;sigiloso",
            "1100001;Abaixo;TB;800;2",
            "x;Código Ruim;TB;750.5",
        ),
    }
    target_header = MUNICIPAL_TARGET_FILES.header
    sheet = {
        1: target_header,
        2: [1100000, 2031, 80.5, " São <Bento> ", "JA"],
        3: ["1100001", 2031.0, "> 80", None, "NA"],
        4: [],
        7: [1100000.5, "+2031", "80.0", "Ipê"],
        8: [None, 3e9, "#N/A"],
    }
    target_files = {
        "raw/t/inline.xlsx": workbook(sheet),
        "raw/t/shared strings.xlsx": workbook(sheet, shared_strings=True),
        "raw/t/header_only.xlsx": workbook({1: target_header}),
        "raw/t/cut_off.xlsx": workbook(sheet)[:400],
        "raw/t/empty.xlsx": b"",
        "raw/t/no_rows.xlsx": workbook({}),
        "raw/t/other_header.xlsx": workbook({**sheet, 1: target_header[::-1]}),
        "raw/t/surplus_cell.xlsx": workbook({**sheet, 9: [None] * 5 + ["nota"]}),
    }
    files_by_source = {
        STUDENT_FILES.name: student_files,
        MUNICIPALITY_FILES.name: municipality_files,
        STATE_FILES.name: {"raw/e/header_only.csv": build_csv_file(STATE_FILES)},
        MUNICIPAL_TARGET_FILES.name: target_files,
        "outra": {"leiame": b"ignored"},
    }
    return [
        (source, path, content)
        for source, files in files_by_source.items()
        for path, content in files.items()
    ]
