from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from bidtrail.functions.numbers import parse_amount, parse_id, rounded_ratio
from bidtrail.functions.times import not_in_months, to_absolute_seconds
from bidtrail.functions.traffic import resolve_program_id
from bidtrail.functions.urls import last_segment, lot_in_url
from bidtrail.settings import HouseAlias, Period
from tests.support import create_df


def apply_to_texts(spark, column_fn, texts):
    df = create_df(spark, "text STRING", [(text,) for text in texts])
    return dict(df.select("text", column_fn("text")).collect())


def test_lot_in_url_extracts_trailing_number_from_path(spark):
    # The malformed URLs are synthetic test cases.
    expected = {
        "https://h.example/lot/12": 12,
        "https://h.example/7/lot-0012?page=3": 12,
        "https://h.example/lot/12?next=/lot/13?x": 12,
        "https://h.example/a\nb/5": 5,
        "42": 42,
        "/" + "9" * 18: 10**18 - 1,
        "/" + "9" * 19: None,
        "9" * 19: None,
        "https://h.example/lot/12/": None,
        "https://h.example/lot/12\n": None,
        "https://h.example/lot/１２": None,
        "https://h.example/?lot=12": None,
        "x" * 100_000 + "/8?" + "y" * 100_000: 8,
        "": None,
        None: None,
    }
    assert apply_to_texts(spark, lot_in_url, expected) == expected


def test_last_segment_is_returned_unmodified(spark):
    expected = {"a/b/12?x=1": "12?x=1", "a/": "", "plain": "plain", None: None}
    assert apply_to_texts(spark, last_segment, expected) == expected


def test_parse_amount_accepts_only_plain_decimals(spark):
    valid_amounts = {
        "12": 12,
        " 012.5 ": Decimal("12.5"),
        "9" * 12 + ".99": Decimal("999999999999.99"),
    }
    expected = valid_amounts | dict.fromkeys(
        ["", "12.", ".5", "1.234", "-1", "1e3", "1 2", "12\n", "\t12", "9" * 13]
    )
    assert apply_to_texts(spark, parse_amount, expected) == expected


def test_parse_id_accepts_only_canonical_integers(spark):
    expected = {"7": 7, "0": 0, "-7": -7} | dict.fromkeys(
        ["07", " 7", "7\n", "+7", "-0", "7.0", "9" * 19, ""]
    )
    assert apply_to_texts(spark, parse_id, expected) == expected


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [(201, 200, 1.01), (-201, 200, -1.01), (1, 3, 0.33), (2, 3, 0.67), (1, 0, None)],
)
def test_rounded_ratio_rounds_half_away_from_zero(spark, part, whole, expected):
    df = create_df(spark, "part BIGINT, whole BIGINT", [(part, whole)])
    assert df.select(rounded_ratio("part", "whole", 2)).first()[0] == expected


def test_to_absolute_seconds_truncates_subseconds_and_ignores_dst(spark):
    timestamps = [
        ("2025-01-01 00:00:00.9", "2025-01-01 00:00:02.1"),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.5"),
        ("2025-03-30 01:30:00", "2025-03-30 02:30:00"),
    ]
    df = create_df(spark, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", timestamps)
    assert [
        gap
        for (gap,) in df.select(
            to_absolute_seconds("b") - to_absolute_seconds("a")
        ).collect()
    ] == [2, 1, 3600]


def test_resolve_program_id_uses_first_literal_alias_match(spark):
    aliases = [HouseAlias("o'hara", 1, "https://a%"), HouseAlias("o'hara", 2)]
    rows = [
        ("o'hara", "https://a%/x"),
        ("o'hara", "https://ab"),
        ("o'hara", None),
        ("9", None),
        (None, None),
    ]
    events_df = create_df(spark, "program_id STRING, url STRING", rows)
    assert [
        row[0] for row in events_df.select(resolve_program_id(aliases)).collect()
    ] == ["1", "2", "2", "9", None]
    assert [row[0] for row in events_df.select(resolve_program_id([])).collect()] == [
        program_id for program_id, _ in rows
    ]


def test_empty_month_exclusion_keeps_all_rows(spark):
    assert (
        create_df(spark, "month STRING", [("2025-06",)])
        .filter(not_in_months("month", ()))
        .count()
        == 1
    )


def test_period_end_is_exclusive():
    assert Period(date(2024, 12, 15), date(2025, 2, 1)).months() == [
        "2024-12",
        "2025-01",
    ]
    with pytest.raises(ValueError, match="start before"):
        Period(date(2025, 1, 1), date(2025, 1, 1))
