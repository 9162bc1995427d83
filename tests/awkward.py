"""A small synthetic dataset of edge cases. The corrupted text is intentional."""

import json
import random
from datetime import timedelta

from almanark.catalogue import MEASURES
from tests.builders import INCOME_CODE, logged, page, record, make_response_row

_COUNTRY_CODES = [
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "OLD",
    "OLDER",
    "LOOP1",
    "REG",
    "WLD",
    "aaa",
    "AAA ",
    " ",
]
_COUNTRY_NAMES = ["Aland", "aland", "Åland", "Åland", "ｚ", "\U00010330", "", None]
_INDICATOR_CODES = [
    *list(MEASURES.values())[:8],
    "SH.XPD.CHEX.GD.ZS",
    "SE.ADT.LITR.ZS",
    "OTHER",
    "sp.pop.totl",
    "",
    None,
]
_VALUES = [None, 0, 0, -4, 1, 10, 10, 11, 12.5, 100, 4000.25]
_INVALID_DATES = [
    None,
    "",
    "2021Q3",
    " 2020",
    "2020\n",
    "2019.0",
    "+202",
    "２０２０",
    "20201",
]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '[{"total": 1}, [',
    '[{"total": 0}, []] x',
    '[{"total": 0}, []],1',
    "[{'total': 0}, []]",
    "null",
    "[1, []]",
    '{"total": 1}',
    '[{"total": 0}]',
    '[{"total": 0}, null]',
    '[{"total": 0}, {}]',
    '[{"Total": 0}, []]',
    '[{"total": 0}, "[]"]',
    '[[{"total": 0}], []]',
]

LOOKUP_ROWS = [
    (INCOME_CODE, "economie"),
    (INCOME_CODE, "economie"),
    (INCOME_CODE, 'trade, "other"'),
    ("SP.POP.TOTL", "Santé"),
    ("SP.POP.TOTL", "Santé"),
    ("NY.GDP.MKTP.CD", "Santé"),
    ("SP.DYN.LE00.IN", ""),
    ("SP.DYN.LE00.IN", None),
    ("OTHER", " two\r\nlines\n "),
    ("ALL.NULL", "back\\slash\\"),
    ("UNUSED", "carriage\rreturn"),
    ("indicator_code", "categorie"),
    ("#hash", '""'),
    ("", "sante"),
    (None, None),
]

REGISTER_ROWS = [
    ("AAA", "Aland", "North", "low", "REG", None),
    ("BBB", "Bland", " North ", "high", "REG", None),
    ("CCC", None, "South", " high", "WLD", "UNREGISTERED"),
    ("DDD", "Dland", " ", "", "UNREGISTERED", "DDD"),
    ("EEE", "Eland", "South", "upper_middle", "LOOP1", "LOOP1"),
    ("OLD", "Old", "South", "lower_middle", "SELF", "AAA"),
    ("OLDER", "Older", "South", None, "REG", "OLD"),
    ("LOOP1", "Loop", None, None, "LOOP2", "LOOP2"),
    ("LOOP2", "Loop", None, None, "LOOP3", "LOOP1"),
    ("LOOP3", "Loop", None, None, "LOOP1", None),
    ("SELF", "Self", None, None, "SELF", None),
    ("REG", "Region", None, None, "WLD", None),
    ("WLD", "World", None, None, None, None),
    (" ", "Blank", "North", "low", "WLD", "AAA"),
]


def generate_raw_rows():
    """Generate raw rows from few distinct values and loads, so ties, conflicts, withdrawals and reverts are common."""
    rng = random.Random(7)
    rows = []
    for country in _COUNTRY_CODES:
        for year in rng.sample(range(1997, 2026), 21):
            for code in rng.sample(_INDICATOR_CODES, 12):
                values = rng.sample(_VALUES, 2)
                names = rng.sample(_COUNTRY_NAMES, 2)
                for _ in range(rng.choice([1, 1, 2, 5])):
                    api_record = record(
                        rng.choice(values), country, year, code, rng.choice(names)
                    )
                    rows.append(logged(api_record, rng.choice([-3, 0, 6, 11, 12, 15])))
    rows += [
        logged(record(1, "AAA", date), load)
        for date in _INVALID_DATES
        for load in (0, 16)
    ]
    rows += [
        logged(record(value, country), load)
        for country in (None, "")
        for value in (1, 2)
        for load in (0, 6)
    ]
    rows += [
        logged(record(3, None), 6),
        logged(record(None, "NAMELESS", "0042", "ALL.NULL", None)),
    ]
    rows += [logged(record(5, "BBB", 1990, indicator=None, country=None))]
    year_boundary_row = logged(record(6, "BBB", 1991), 12)
    rows.append(
        {
            **year_boundary_row,
            "inserted_at": year_boundary_row["inserted_at"] - timedelta(microseconds=1),
        }
    )
    rng.shuffle(rows)
    return rows


def pages():
    """Build API pages for three runs with records, including already loaded and reverted ones, and one empty run."""
    existing_records = [
        record(
            row["value"],
            row["countryiso3code"],
            row["date"],
            name=row["country"]["value"],
        )
        for row in generate_raw_rows()
        if row["indicator"]
        and row["indicator"]["id"] == INCOME_CODE
        and row["date"] in ("2019", "2021")
    ]
    new_record = record(
        77.5, "AAA", 2021, name='Å "quoted", line:\nbreak \\ \U00010330'
    )
    edge_case_records = [
        *(
            record(value, "BBB", 2019)
            for value in ("41.5", "..", "NaN", "Infinity", "1e999", "1d", True)
        ),
        record(
            1, "NEW", 2020, code=None, note={"wave": 3, "margin": 2.5, "final": False}
        ),
        record(2, "NEW", 2020, note="plain", Note=1, tags=[7], empty={}),
        {"date": 2020},
        {},
    ]
    reordered_body = json.dumps(
        [{"total": 1}, [dict(reversed(new_record.items()))], "more"],
        ensure_ascii=False,
        indent=1,
    )
    rows = [
        page(existing_records[::2], 1, 3, None),
        page([new_record, new_record, *edge_case_records], 2, 3, 99),
        page([], 3, 2, 5),
        page([record(-1)], 4, 4),
        page([record(-2)], 0, 1),
        page(existing_records[1::3], run=21),
        make_response_row(reordered_body, code="REORDERED", run=21),
        page([record(78, "AAA", 2021)], 1, 2, 2, run=23),
        page([new_record], 2, 3, run=23),
        page([], 3, 3, run=23),
        *(
            page(
                [record(page_count, "CCC")],
                1,
                page_count,
                1.0,
                code=f"PAGES {page_count!r}",
            )
            for page_count in ("2", 2.5, None, 0)
        ),
        *(page([record(-3)], page_number, 3, code="HOLE") for page_number in (1, 3)),
        page([record(-4)], 2, 2, code="NO FIRST"),
        page([record(-5)], -1, 1, code="ONLY NEGATIVE"),
        page([record(-6)], 1, 2, code="LATE ERROR"),
        page([record(-7)], 2, 2, code="LATE ERROR", status=429),
        page([record(-8)], 1, 10**15, code="ENDLESS"),
        page([record(-9)], 2**31 - 1, 1, code="ENDLESS"),
        make_response_row(None, code="TIMEOUT", run=22, status=None),
        make_response_row('[{"total": null}, []]', code="NOTHING", run=22),
        *(
            make_response_row(body, code=f"BAD {index}", run=22)
            for index, body in enumerate(_MALFORMED_BODIES)
        ),
    ]
    return rows + rows[::3]
