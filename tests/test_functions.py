import csv
import io
import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col, expr, lit, transform

from mirante.functions import dates, periods, weather
from mirante.functions.columns import fill_forward
from mirante.functions.csv import split_csv_cells, split_csv_records
from mirante.functions.json import json_object, quote_lossy_numbers
from mirante.functions.numbers import exact_mean, divide_and_round, plain_integer
from mirante.functions.registry import register_functions
from mirante.functions.text import SPACE, WHITE_SPACE, contains_any, extract_all, trim
from tests.support import create_df, collect_rows, evaluate_expression


def test_forward_fills_nulls_within_array(spark):
    arrays = [
        list(items)
        for size in range(5)
        for items in product(["a", "b", None], repeat=size)
    ]
    expected = [
        list(accumulate(items, lambda previous, item: item or previous))
        for items in arrays
    ]
    assert evaluate_expression(
        spark, fill_forward(col("x")), "array<string>", [*arrays, None]
    ) == [*expected, None]


def test_trim_and_space_pattern_match_same_whitespace(spark):
    characters = "".join(map(chr, range(1, 0x3100)))
    assert evaluate_expression(
        spark, extract_all("x", SPACE, 0), "string", [characters]
    ) == [list(WHITE_SPACE)]
    assert evaluate_expression(
        spark, trim("x"), "string", [f"{WHITE_SPACE}à b{WHITE_SPACE}", WHITE_SPACE]
    ) == ["à b", ""]


def test_contains_any_matches_terms_literally(spark):
    has_match = contains_any("x", ["a.b", "\\E(", "é #&-"])
    assert evaluate_expression(
        spark, has_match, "string", ["a.b", "axb", "x\\E(", "é #&-"]
    ) == [True, False, True, True]
    assert evaluate_expression(spark, contains_any("x", []), "string", ["a"]) == [False]


def test_plain_integer_accepts_only_up_to_nine_ascii_digits(spark):
    texts = ["007", "999999999", "1000000000", "-1", "1\n", "١", "", None]
    assert (
        evaluate_expression(spark, plain_integer("x"), "string", texts)
        == [7, 999_999_999] + [None] * 6
    )


def test_division_rounds_half_away_from_zero(spark):
    quotient = divide_and_round(col("x"), lit(10))
    assert evaluate_expression(spark, quotient, "bigint", [14, 15, -14, -15, 0]) == [
        1,
        2,
        -1,
        -2,
        0,
    ]


def test_exact_mean_avoids_double_rounding(spark):
    # The mean is 0.0049999, which avg() would first round to 0.005.
    df = spark.range(100_001).selectExpr(
        "cast(if(id = 0, 500, 0) AS decimal(5,2)) AS x"
    )
    assert collect_rows(df.agg(exact_mean("x", 2))) == [(Decimal("0.00"),)]


def test_json_object_accepts_only_single_well_formed_object(spark):
    # Synthetic malformed JSON.
    malformed = ['{"a": 1} x', '{"a": 1}}', '{"a": 1}]}', '{"a": 1}, {}', "{'a': 1}"]
    malformed += ['{"a": 01}', '{"a": NaN}', "{1.5: 2}", '{"a": 1}], "b": [2']
    malformed += [
        '{"a": 1},null],"complete":true} junk',
        '{"a": 1},null],"b":[1',
        '{"a": 1},{}',
        '{"a": 1}]}',
    ]
    non_objects = ["[]", '[{"a": 1}]', "null", "7", '"{}"', "", None]
    is_object = json_object(quote_lossy_numbers("x"), "a string").isNotNull()
    assert evaluate_expression(spark, is_object, "string", ["{}", ' {"b": []}\n']) == [
        True,
        True,
    ]
    assert not any(
        evaluate_expression(spark, is_object, "string", malformed + non_objects)
    )


@pytest.mark.parametrize(
    ("fields", "lenient"),
    [
        ("id string, n string", False),
        ("id string, block struct<time array<string>>", True),
    ],
)
def test_json_validation_matches_strict_parser_on_mutated_input(spark, fields, lenient):
    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Synthetic mutations: at every position, truncate the document or delete, insert or replace one character.
    valid_json = '{"id": "a\\n", "n": -1.5, "block": {"time": ["x", null], "k": 10}, "other": [true, {"y": "z"}]}'
    mutations = [valid_json[:position] for position in range(len(valid_json))]
    for position, delete_count, inserted in product(
        range(len(valid_json) + 1), (0, 1), ["", *"{}[],:\"\\'x0.-\n/"]
    ):
        mutations.append(
            valid_json[:position] + inserted + valid_json[position + delete_count :]
        )
    results = evaluate_expression(
        spark,
        json_object(quote_lossy_numbers("x"), fields, lenient).isNotNull(),
        "string",
        mutations,
    )
    assert [
        text
        for text, is_valid in zip(mutations, results, strict=True)
        if is_valid != is_object(text)
    ] == []


def test_json_numbers_preserve_original_text(spark):
    numbers = [
        "1.50",
        "1e3",
        "-0",
        "-0.0",
        "12",
        "123456789012345678901234567890",
        "0.10000000000000000001",
    ]
    numbers.append("9" * 1200)
    documents = [
        f'{{"b": "\\": 2.50", "c": [7, 1.0], "a" : {number}}}' for number in numbers
    ]
    parsed = evaluate_expression(
        spark,
        json_object(quote_lossy_numbers("x"), "a string, b string"),
        "string",
        documents,
    )
    assert [(row["a"], row["b"]) for row in parsed] == [
        (number, '": 2.50') for number in numbers
    ]


def test_parses_csv_with_quotes_line_breaks_and_very_long_cell(spark):
    long_cell = 'x""\n' * 50_000
    text = f'\N{BYTE ORDER MARK}a;b\r\n\r\n"1;""2""";\n"{long_cell}"'
    cells = transform(
        split_csv_records("x", ";"), lambda record: split_csv_cells(record, ";")
    )
    assert evaluate_expression(spark, cells, "string", [text]) == [
        [["a", "b"], ['1;"2"', ""], ['x"\n' * 50_000]]
    ]


def test_csv_parsing_matches_stdlib_on_short_inputs(spark):
    texts = [
        "".join(parts)
        for size in range(7)
        for parts in product(["a", ";", '"', "\n", "\r\n"], repeat=size)
    ]
    expected = [
        [row for row in csv.reader(io.StringIO(text, newline=""), delimiter=";") if row]
        for text in texts
    ]
    cells = transform(
        split_csv_records("x", ";"), lambda record: split_csv_cells(record, ";")
    )
    assert evaluate_expression(spark, cells, "string", texts) == expected


def test_timestamps_are_independent_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    in_dst_gap = dates.zoneless(datetime(2024, 3, 10, 2, 30))
    after_dst_gap = dates.zoneless(datetime(2024, 3, 10, 4))
    expressions = (
        dates.hours_between(in_dst_gap, after_dst_gap),
        dates.hour_start(in_dst_gap),
        dates.format_iso_seconds(in_dst_gap),
        dates.utc_now(),
    )
    ((elapsed_hours, hour_start, iso_text, now),) = collect_rows(
        spark.range(1).select(*expressions)
    )
    assert (elapsed_hours, hour_start, iso_text) == (
        1.5,
        datetime(2024, 3, 10, 2),
        "2024-03-10T02:30:00",
    )
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


@pytest.mark.parametrize(
    ("url", "period"),
    [
        ("/2021/23.05_maio.pdf", (2023, 5)),
        ("/2021/boletim_2024_03.pdf", (2024, 3)),
        ("jan-MARCO-2022.pdf", (2022, 3)),
        ("sumario.pdf", (2020, 3)),
        ("b-13-02.pdf", (2020, None)),
    ],
)
def test_extracts_bulletin_year_and_month(spark, url, period):
    link_df = create_df(
        spark, {"url": "string", "text": "string"}, [(url, "Edição de 2020")]
    )
    assert collect_rows(
        link_df.select(
            periods.extract_bulletin_year("url", "text"),
            periods.extract_bulletin_month("url"),
        )
    ) == [period]


def test_weather_classes_at_thresholds(spark):
    assert evaluate_expression(
        spark, weather.beaufort("x"), "double", [0.99, 1, 117.99, 118, None]
    ) == [0, 1, 11, 12, 12]
    rain_classes = evaluate_expression(
        spark, weather.precipitation_class("x"), "double", [0, -1, 5, 20, 50, None]
    )
    assert rain_classes == ["dry", "light", "moderate", "heavy", "extreme", "extreme"]
    risk_levels = evaluate_expression(
        spark,
        weather.uv_risk_level("x", keep_null=True),
        "double",
        [2.99, 3, 6, 8, 11, None],
    )
    assert risk_levels == ["low", "moderate", "high", "very_high", "extreme", None]


def test_conversions_are_callable_from_sql(spark):
    register_functions(spark)
    calls = "fahrenheit(-17.78), beaufort(30), weather_label(45), weather_label(4), month_name(3), month_number('DEZ')"
    assert collect_rows(spark.sql(f"SELECT {calls}")) == [
        (Decimal("0.00"), 5, "Fog", "Unknown", "Março", 12)
    ]


@pytest.mark.parametrize(
    ("conversion", "kind", "inputs"),
    [
        (
            weather.fahrenheit,
            "decimal(5,2)",
            [Decimal(hundredths) / 100 for hundredths in range(-2000, 2000, 7)],
        ),
        (weather.beaufort, "double", range(-1, 120)),
        (weather.precipitation_class, "double", range(-1, 52)),
        (weather.uv_risk_level, "double", range(-1, 13)),
        (weather.weather_label, "int", range(101)),
        (dates.month_name, "int", range(14)),
        (dates.month_number, "string", [*dates.MONTH_NAMES, "Out", "marco"]),
    ],
)
def test_sql_function_matches_column_function(spark, conversion, kind, inputs):
    register_functions(spark)
    sql_results = evaluate_expression(
        spark, expr(f"{conversion.__name__}(x)"), kind, [*inputs, None]
    )
    assert sql_results == evaluate_expression(
        spark, conversion("x"), kind, [*inputs, None]
    )
