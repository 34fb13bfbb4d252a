import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions import draws, numeric, text
from tablewright.functions.names import deduplicate_names
from tablewright.operators.features import add_powers, add_transformations, from_numpy
from tests.odd_tables import INF, NAN
from tests.support import assert_rows_equal


@pytest.fixture
def check(table):
    """Return a helper that checks an expression on column x against (input, expected) pairs."""

    def assert_expression(dtype, expression, cases):
        df = table(
            f"n int, x {dtype}", *[(i, value) for i, (value, _) in enumerate(cases)]
        )
        assert_rows_equal(
            df.select("n", expression),
            [(i, expected) for i, (_, expected) in enumerate(cases)],
        )

    return assert_expression


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number(check, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {" 4 ": 4.0, "+2": 2.0, ".5": 0.5, "4.": 4.0, "1e1": 10.0, "-2.5E-1": -0.25}
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "2,5",
        "1d",
        "1_000",
        "0x1F",
        "70m2",
        "1e999",
        "4\n",
        "３",
        ".",
    ]
    check(
        "string",
        text.parse_number("x"),
        [*valid.items(), *dict.fromkeys(invalid).items()],
    )


@pytest.mark.parametrize(
    ("position", "expected"),
    [
        (0, [1.0, None, None, -4.0]),
        (1, [200.0, 70.0, None, None]),
        (-1, [200.0, 70.0, None, -4.0]),
        (-3, [None] * 4),
    ],
)
def test_extract_number(check, position, expected):
    texts = ["1,200 sq ft", "approx. 70", "10-20", "x" * 100_000 + " -4 C"]
    check(
        "string",
        text.extract_number("x", position),
        [*zip(texts, expected), (None, None), ("none", None)],
    )


def test_normalize_category_does_not_trim_or_collapse_whitespace(check):
    check(
        "string",
        text.normalize_category("x"),
        [(" New  York", "_new__york"), ("É\t", "é\t"), ("", ""), (None, None)],
    )


@pytest.mark.parametrize(
    ("pattern", "matching", "other"),
    [
        (text.TextPattern("a.c"), "xabcx", "a\nc"),
        (text.TextPattern("a.c", flags="s"), "a\nc", "ac"),
        (text.TextPattern("a.c", literal=True), "a.c", "abc"),
        (text.TextPattern("É(", literal=True, ignore_case=True), "é(", "e("),
        (text.TextPattern("caf[É]", ignore_case=True), "Café", "cafe"),
        (text.TextPattern(r"^\w+$"), "café", "a b"),
    ],
)
def test_patterns(check, pattern, matching, other):
    check(
        "string",
        pattern.found_in("x"),
        [(matching, True), (other, False), (None, None)],
    )


def test_contains_all_words_requires_whole_word_matches(check):
    cases = {
        "HIKE, the #rent": True,
        "rents rent\nhike": True,
        "rent hikes": False,
        "rent_ hike": False,
        "𝒜rent hike": False,
    }
    check(
        "string",
        text.contains_all_words("x", "rent-hike"),
        [*cases.items(), ("😀rent😀hike", True)],
    )
    with pytest.raises(ValueError, match="no word"):
        text.contains_all_words("x", "?!")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_functions_ignore_session_time_zone(check, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    as_of = datetime(2018, 3, 12)
    timestamp_cases = [
        (datetime(2018, 3, 11, 2, 24), 0.9),
        (datetime(2018, 3, 13, 12), -1.5),
        (None, None),
    ]
    check("timestamp_ntz", text.days_before("x", as_of), timestamp_cases)
    check("date", text.days_before("x", as_of), [(date(2018, 3, 2), 10.0)])
    string_cases = [
        ("Mon Mar 11 04:30:01 +0200 2018", datetime(2018, 3, 11, 2, 30, 1)),
        ("Wed Feb 30 11:02:45 +0000 2018", None),
    ]
    check("string", text.parse_post_time("x"), string_cases)


def test_threshold_flag_is_strict_and_zero_for_missing_values(check):
    check(
        "double",
        numeric.above_threshold("x", 4),
        [(4.0, 0), (4.1, 1), (INF, 1), (NAN, 0), (None, 0)],
    )


def test_signed_logarithm(check):
    check(
        "double",
        numeric.apply_with_sign("x"),
        [
            (math.e, 1.0),
            (-math.e, -1.0),
            (-0.5, math.log(2)),
            (0.0, None),
            (-INF, None),
        ],
    )


def test_interactions_are_null_unless_finite(check):
    check(
        "double",
        numeric.interaction("x", F.lit(0.0), "**"),
        [(0.0, 1.0), (NAN, None), (INF, None)],
    )
    check(
        "double", numeric.interaction("x", F.lit(0.5), "**"), [(4.0, 2.0), (-4.0, None)]
    )
    check(
        "double",
        numeric.interaction("x", F.lit(2.0), "reciprocal"),
        [(2.0, 0.25), (0.0, None)],
    )
    with pytest.raises(ValueError, match="Unknown interaction"):
        numeric.interaction("a", "b", "%")


def test_numpy_transformation_applies_to_all_numeric_columns(table):
    df = table("name string, x double", ("a", -8.0), ("b", NAN), ("c", None))
    assert_rows_equal(
        add_transformations(df, function=from_numpy(np.cbrt)).drop("x"),
        [("a", -2.0), ("b", None), ("c", None)],
    )


@pytest.mark.parametrize("degrees", [0, 2.0, True, "2", [2], {"y": 2}, {"x": -1}])
def test_add_powers_rejects_invalid_degrees(table, degrees):
    with pytest.raises(ValueError, match="degree"):
        add_powers(table("x double"), ["x"], degrees)


def test_complete_vectors(check):
    incomplete = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [NAN, 1.0],
        [INF, 1.0],
        [1.0, -INF],
    ]
    check(
        "array<double>",
        numeric.is_complete("x", 2),
        [([0.0, -1e308], True), *[(v, False) for v in incomplete]],
    )


def test_argmax_class_returns_first_class_on_tie(check):
    check(
        "array<double>",
        numeric.argmax_class("x", ["a", "b", "c"]),
        [([0.2, 0.4, 0.4], "b"), (None, None)],
    )


def test_md5_key_is_digest_prefix(check):
    check("long", F.shiftright(draws.md5_key(42, "x"), 28), [(7, 1409445407)])


def test_poisson_sample_counts_have_unit_mean_and_variance(spark):
    keys_df = spark.range(200_000).select(draws.random_key(1, "id").alias("key"))
    counts_df = keys_df.select(draws.poisson_sample_count("key").alias("n"))
    assert tuple(
        counts_df.select(
            F.avg("n"), F.var_pop("n"), F.avg((F.col("n") == 0).cast("int"))
        ).first()
    ) == pytest.approx((1, 1, 1 / math.e), abs=0.01)


def test_duplicate_names_get_numeric_suffixes():
    assert deduplicate_names(["a", "A", "a_2", "id"], taken=["ID"]) == [
        "a",
        "A_2",
        "a_2_2",
        "id_2",
    ]
