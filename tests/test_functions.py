"""Test the SQL expression helpers against pure Python reference implementations."""

import csv
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

import pyarrow as pa
import pytest

from chalkmart.functions.csv_lines import is_header, is_valid_record, split_record
from chalkmart.functions.dates import utc_date, prior_year_value, year_label
from chalkmart.functions.expressions import pushdown_barrier, is_in, literal
from chalkmart.functions.numbers import mean, rounded_mean, to_number
from chalkmart.functions.text import (
    is_well_formed_code,
    normalize_for_comparison,
    normalize_code,
    normalize_label,
)
from tests.support import collect_rows, settings


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in product(alphabet, repeat=length)
    ]


def evaluate(spark, expression: str, texts: list[str | None]) -> dict:
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return dict(collect_rows(df, "text", expression))


def reference_parse_number(text: str, data_type: str, strip_chars: str):
    cleaned = "".join(
        character for character in text if character not in strip_chars
    ).strip(" ")
    if data_type == "int":
        is_valid_int = (
            re.fullmatch("[+-]?[0-9]+", cleaned) and -(2**31) <= int(cleaned) < 2**31
        )
        return int(cleaned) if is_valid_int else None
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", cleaned):
        return None
    precision, scale = map(int, re.findall("[0-9]+", data_type))
    number = Decimal(cleaned).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=200)
    )
    return number if abs(number) < 10 ** (precision - scale) else None


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("data_type", "strip"),
    [("int", ""), ("int", ","), ("decimal(5,2)", "%"), ("decimal(18,2)", ",%")],
)
def test_to_number_matches_reference_parser_for_all_short_strings(
    spark, data_type, strip, ansi
):
    texts = generate_all_strings("05 .+-,%eE\t\n\x7f٣", 4) + [
        *(
            "2147483647",
            "2,147,483,648",
            "-2147483648",
            "999.994",
            "999.995%",
            "-0.005",
            "1f",
        ),
        *("0" * 60 + "7", "0." + "4" * 60, "9" * 60, " 12", "Infinity"),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        numbers = evaluate(spark, to_number("text", data_type, strip), texts)
    assert numbers == {
        text: reference_parse_number(text, data_type, strip) for text in texts
    }


def reference_parse_csv_line(line: str) -> list[str | None] | None:
    """Return the parsed fields if they round-trip to the line with optional quoting, else None."""
    try:
        fields = next(csv.reader([line.replace("\r", "R")], strict=True), None) or [""]
    except csv.Error:
        return None
    fields = [field.replace("R", "\r") for field in fields]
    quoting_variants = [
        ['"' + field.replace('"', '""') + '"']
        + ([] if set(field) & set('",') else [field])
        for field in fields
    ]
    if line not in map(",".join, product(*quoting_variants)):
        return None
    return [field or None for field in fields]


@pytest.mark.parametrize("width", [1, 2, 3])
def test_record_parsing_matches_csv_module_for_all_short_lines(spark, width):
    lines = generate_all_strings('a,"', 8) + generate_all_strings(
        ' ,"\\\r\ufeff\uffff', 4
    )
    fields = split_record("text")
    records = evaluate(
        spark, f"IF({is_valid_record('text', width)}, {fields}, NULL)", list(set(lines))
    )
    expected = {line: reference_parse_csv_line(line) for line in lines}
    assert records == {
        line: record if record and len(record) == width else None
        for line, record in expected.items()
    }


def test_long_quoted_field_is_not_truncated(spark):
    field = 'say "hi", ' * 100_000
    line = '"' + field.replace('"', '""') + '",x'
    first_field_expr = (
        f"IF({is_valid_record('text', 2)}, {split_record('text')}[0], NULL)"
    )
    assert evaluate(spark, first_field_expr, [line]) == {line: field}


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            is_header("text", ["sy", "code"]),
            {
                "sy,code": True,
                '\ufeff"SY",Code': True,
                "code,sy": False,
                "sy, code": False,
            },
        ),
        (
            normalize_code("text"),
            {
                " 123 ": "00000123",
                "123456789": "123456789",
                "12a": "12a",
                "  ": None,
                None: None,
            },
        ),
        (
            normalize_label("text", "All Students"),
            {
                " ALL students ": "All Students",
                "All\tStudents": "All\tStudents",
                None: None,
            },
        ),
        (normalize_for_comparison("text"), {" ÉlA  ": " Éla", "A\t": "a\t"}),
        (
            is_well_formed_code("text"),
            {"01000000": True, "1000000": False, "01000000\n": False, None: False},
        ),
        (
            year_label("int(text)"),
            {"2026": "2025-2026", "-2147483648": "-2147483649--2147483648"},
        ),
        (is_in("text", ["it's", "a\\b"]), {"it's": True, "a\\b": True, "ab": False}),
        (is_in("text", []), {"a": False}),
        (f"{literal(-1.5e-20)} + 0", {"": -1.5e-20}),
    ],
)
def test_text_expressions(spark, expression, cases):
    assert evaluate(spark, expression, list(cases)) == cases


def test_rounded_mean_avoids_double_rounding(spark):
    below_half_df = spark.range(2_000_001).selectExpr(
        "IF(id < 1000000, 0.01, 0.00) AS value"
    )
    assert collect_rows(below_half_df, rounded_mean("value", "decimal(5,2)")) == [
        (Decimal("0.00"),)
    ]


def test_mean_rounds_half_away_from_zero_and_is_null_for_all_null_input(spark):
    values_df = spark.sql("VALUES (-0.01), (-0.02), (NULL) AS t(value)")
    assert collect_rows(values_df, rounded_mean("value", "decimal(5,2)")) == [
        (Decimal("-0.02"),)
    ]
    assert collect_rows(values_df.filter("value IS NULL"), mean("value")) == [(None,)]


def test_prior_year_value_is_null_when_prior_year_is_missing(spark):
    rows = [(1, 2020, "a"), (1, 2021, "b"), (1, 2023, "c")]
    df = spark.createDataFrame(rows, "org int, school_year int, v string")
    assert collect_rows(df, "v", prior_year_value("v", "org")) == [
        ("a", None),
        ("b", "a"),
        ("c", None),
    ]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        datetime(2026, 11, 1, 0, 30, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        dates = collect_rows(
            spark.createDataFrame(pa.table({"moment": timestamps})), utc_date("moment")
        )
    assert dates == [(date(1969, 12, 31),), (date(2026, 11, 1),)]


def test_pushdown_barrier_prevents_inlining_into_filter(spark, capsys):
    df = spark.range(9).selectExpr(f"{pushdown_barrier('sqrt(id)')} AS root")
    filtered_df = df.filter("root BETWEEN 1 AND 2")
    filtered_df.explain()
    assert capsys.readouterr().out.count("SQRT") == 1
    assert filtered_df.count() == 4
