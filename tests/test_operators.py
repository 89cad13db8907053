import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, desc, expr

from mirante.operators import keyed, sequence
from mirante.operators.lookup import (
    filter_containing_any,
    look_up_surrogate_key,
    look_up_version,
)
from mirante.operators.quality import (
    FAILING_ROWS,
    QualitySuite,
    accepted_range,
    accepted_values,
    not_null,
    find_schema_mismatches,
)
from mirante.operators.ranking import number_rows
from mirante.operators.scd import build_snapshot_versions
from tests.support import assert_same_rows, create_df, get_executed_plan, collect_rows


@pytest.fixture
def sightings(spark):
    """Return skewed rows in random order: the null key and key 1 each hold about a third of them."""
    choice = random.Random(1).choice
    rows = [
        (
            choice([None, 1, choice(range(2, 60))]),
            time,
            choice([None, None, None, "a", "b"]),
        )
        for time in range(900)
    ]
    random.Random(2).shuffle(rows)
    return create_df(spark, {"key": "int", "time": "int", "value": "string"}, rows)


def test_rows_are_numbered_in_order_across_partitions(spark, many_partitions):
    numbered_df = number_rows(spark.range(1000, numPartitions=7), "place", [desc("id")])
    assert_same_rows(numbered_df, [(value, 1000 - value) for value in range(1000)])
    assert numbered_df.rdd.getNumPartitions() > 1


def test_row_numbers_continue_from_existing_max(spark):
    existing_df = create_df(spark, {"place": "bigint"}, [(2**40,), (None,)])
    numbered_df = number_rows(
        spark.range(100, numPartitions=10).where("id > 40"), "place", after=existing_df
    )
    assert sorted(row_number for _, row_number in collect_rows(numbered_df)) == [
        2**40 + offset for offset in range(1, 60)
    ]


@pytest.mark.parametrize("hot_keys", [1, 100])
def test_hot_key_slicing_matches_unsliced_window(
    sightings, many_partitions, monkeypatch, hot_keys
):
    def add_window_columns(df, window):
        value = col("value")
        sparse_value = expr("if(time % 400 = 0, time, NULL)")
        df = window.after(
            window.before(df, earlier=value, far_back=sparse_value),
            later=value,
            far_ahead=sparse_value,
        )
        return window.number(df.where("time % 7 > 0"), "place")

    unsliced_df = sequence.apply_key_window(
        sightings, ["key"], ["time"], add_window_columns
    )
    monkeypatch.setattr(sequence, "HOT_KEY_ROWS", 50)
    monkeypatch.setattr(keyed, "HOT_KEYS", hot_keys)
    sliced_df = sequence.apply_key_window(
        sightings, ["key"], ["time"], add_window_columns
    )
    assert "_slice" in get_executed_plan(sliced_df)
    assert "_slice" not in get_executed_plan(unsliced_df)
    assert sliced_df.dtypes == unsliced_df.dtypes
    assert_same_rows(sliced_df, unsliced_df)


def test_snapshot_versions_with_hot_keys(sightings, many_partitions, monkeypatch):
    monkeypatch.setattr(sequence, "HOT_KEY_ROWS", 50)
    versions_by_key = {}
    for key, time, value in sorted(collect_rows(sightings), key=lambda row: row[1]):
        versions = versions_by_key.setdefault(key, [])
        if not versions or versions[-1][2] != value:
            if versions:
                versions[-1][-1] = time
            versions.append([key, time, value, len(versions) + 1, time, None])
    expected = [
        tuple(version) for versions in versions_by_key.values() for version in versions
    ]
    assert_same_rows(
        build_snapshot_versions(sightings, ["key"], "time", ["value"]), expected
    )


def test_duplicate_keys_are_dropped_before_shuffle(sightings):
    plan = get_executed_plan(keyed.first_per_key(sightings, ["key"], [desc("time")]))
    assert "Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize(
    ("most_rows", "is_broadcast"), [(10, True), (keyed.BROADCAST_KEYS + 1, False)]
)
def test_incoming_keys_are_broadcast_only_within_threshold(
    spark, configure, most_rows, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    new_df = keyed.not_yet_stored(
        spark.range(95, 103), spark.range(100), ["id"], most_rows
    )
    assert ("BroadcastExchange" in get_executed_plan(new_df)) == is_broadcast
    assert_same_rows(new_df, [(100,), (101,), (102,)])


def test_lookup_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    spark, large_joins
):
    sales_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS id", "xxhash64(id)"
    )
    joined_df = look_up_surrogate_key(
        sales_df,
        spark.range(1000).selectExpr("xxhash64(id) % 1000 AS id", "id AS sk"),
        "id",
        "sk",
    )
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_version_lookup_matches_brute_force(spark):
    rng = random.Random(4)

    def random_date():
        typical_date = rng.choice([date(1970, 1, 1), date(2024, 1, 1)]) + timedelta(
            rng.randint(-9, 9)
        )
        return rng.choice([typical_date] * 20 + [None, date.min, date.max])

    versions = [
        (rng.choice([None, *range(60)]), sk, random_date(), random_date())
        for sk in range(400)
    ]
    rows = [(rng.choice([None, *range(62)]), random_date()) for _ in range(3000)]

    def find_valid_surrogate_keys(key, as_of):
        for natural_key, sk, start, end in versions:
            if (
                None not in (key, as_of, start)
                and natural_key == key
                and start <= as_of
                and (end is None or as_of < end)
            ):
                yield sk

    actual_df = look_up_version(
        create_df(spark, {"key": "int", "day": "date"}, rows),
        create_df(
            spark,
            {"key": "int", "sk": "bigint", "start": "date", "end": "date"},
            versions,
        ),
        natural_key="key",
        surrogate_key="sk",
        day="day",
        validity=("start", "end"),
    )
    assert_same_rows(
        actual_df,
        [(*row, max(find_valid_surrogate_keys(*row), default=None)) for row in rows],
    )


@pytest.mark.parametrize("shortest", [1, 4, 9])
def test_substring_lookup_matches_brute_force(spark, shortest):
    rng = random.Random(shortest)

    def random_text(min_length, max_length):
        return "".join(
            rng.choices("aé\n\N{CYCLONE}", k=rng.randint(min_length, max_length))
        )

    words = [
        random_text(shortest, shortest),
        *(random_text(shortest + 2, 12) for _ in range(20)),
    ]
    texts = [random_text(0, 14) for _ in range(200)] + [
        random_text(0, 3) + word + random_text(0, 3) for word in words
    ]
    actual_df = filter_containing_any(
        *(
            create_df(spark, {"x": "string"}, zip([*values, "", None]))
            for values in (texts, words)
        )
    )
    assert_same_rows(
        actual_df, {(value,) for value in texts if any(word in value for word in words)}
    )


def test_suite_counts_and_stores_failing_rows(spark, store):
    df = create_df(
        spark,
        {"level": "int", "code": "string"},
        [(0, "a"), (5, None), (6, "z"), (None, "a")],
    )
    rules = [
        not_null("level"),
        accepted_range("level", 0, 5),
        accepted_values("code", ["a"]),
    ]
    report = (
        QualitySuite()
        .columns("t", df, rules)
        .expect_none("t", "level", "negative", df.where("level < 0"))
        .run(store)
    )
    assert [outcome.failures for outcome in report.outcomes] == [1, 1, 1, 0]
    assert not report.passed
    row_failing_two_rules = '{"level":6,"code":"z"}'
    assert_same_rows(
        store.read(FAILING_ROWS).select("test_name", "failing_row"),
        [
            ("not_null", '{"level":null,"code":"a"}'),
            ("accepted_range", row_failing_two_rules),
            ("accepted_values", row_failing_two_rules),
        ],
    )


def test_warning_does_not_fail_suite(spark, store):
    report = (
        QualitySuite()
        .columns("t", spark.range(3), [accepted_range("id", 0, 1).as_warning()])
        .run(store)
    )
    assert report.passed
    assert collect_rows(report.table(spark)) == [
        ("t", "id", "accepted_range", 1, False)
    ]


def test_suite_rejects_duplicate_rules(spark):
    with pytest.raises(ValueError, match="already"):
        QualitySuite().columns("t", spark.range(1), [not_null("id"), not_null("id")])


def test_reports_schema_mismatches(spark):
    mismatches = find_schema_mismatches(spark.range(1), {"id": "int", "name": "string"})
    assert mismatches == ["column id is bigint, not int", "column name is missing"]
