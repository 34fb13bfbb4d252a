import pytest
from pyspark.sql import functions as F

from tablewright.functions.text import TextPattern
from tablewright.operators import counting, joins
from tests.odd_tables import NAN
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("how", "count"), [("inner", 3), ("left", 4), ("right", 4), ("outer", 5)]
)
def test_null_and_nan_join_keys_match(table, how, count):
    left = table("k double, v int", (1.0, 1), (2.0, 2), (None, 3))
    right = table("k double, v int", (2.0, 4), (2.0, 5), (3.0, 6), (NAN, 7))
    merged = joins.merge(left, right, "k", "k", how)
    assert merged.columns == ["k", "v_x", "v_y"] and merged.count() == count


def test_merge_join_key_defaults_to_index_on_either_side(table):
    left = joins.set_index(table("a int, `to.b` int", (1, 20), (2, 1)), "a")
    right = joins.set_index(table("b int, to_a int", (1, 2), (20, 9)), "b")
    assert_rows_equal(joins.merge(left, right), [(1, 20, 1, 2)])
    assert_rows_equal(
        joins.merge(left, right, left_on="to.b"), [(1, 20, 20, 9), (2, 1, 1, 2)]
    )
    merged = joins.merge(left, right, right_on="to_a", how="outer", indicator="side")
    assert_rows_equal(
        merged,
        [
            (2, 1, 1, 2, "both"),
            (1, 20, None, None, "left"),
            (None, None, 20, 9, "right"),
        ],
    )
    with pytest.raises(ValueError, match="set_index"):
        joins.merge(table("a int"), right)


@pytest.fixture
def skewed(spark):
    """Return DataFrames with hot keys null and -1 (left) and 5 and -2 (right). Negative keys are unmatched."""
    bucket = F.col("id") % 3
    left_key = F.when(bucket == 0, None).when(bucket == 1, -1).otherwise(F.col("id"))
    right_key = (
        F.when(bucket == 0, 5).when(bucket == 1, -2).otherwise(F.nullif("id", F.lit(8)))
    )
    left = spark.range(15_000).select("id", left_key).toDF("l", "a")
    right = spark.range(15_000).select("id", right_key).toDF("r", "b")
    return left, right


@pytest.mark.parametrize("how", joins.JOIN_TYPES)
def test_salted_join_matches_unsalted_join(skewed, no_broadcast, how):
    left, right = skewed
    assert {row[0] for row in joins.hot_keys(left, ["a"]).collect()} == {None, -1}
    assert {row[0] for row in joins.hot_keys(right, ["b"]).collect()} == {5, -2}
    assert_rows_equal(
        joins.salted_join(left, right, ["a"], ["b"], how),
        left.join(right, left.a.eqNullSafe(right.b), how).collect(),
    )


def test_hot_key_on_both_sides_produces_each_pair_once(spark, no_broadcast):
    left = spark.range(4_000).select("id", 0 * F.col("id")).toDF("l", "a")
    right = spark.range(4_000).select("id", 0 * F.col("id")).toDF("r", "b")
    assert joins.hot_keys(left, ["a"]) is not None
    totals = joins.salted_join(left, right, ["a"], ["b"], "outer").agg(
        F.count("*"), F.sum(F.col("l") * F.col("r"))
    )
    assert_rows_equal(totals, [(4_000**2, sum(range(4_000)) ** 2)])


def test_duplicate_rows_with_hot_key_are_spread_across_partitions(
    spark, configure, no_broadcast
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    left = spark.range(0, 90_000, numPartitions=30).select(key.alias("k"))
    merged = joins.merge(left, spark.range(90_000).toDF("k"), "k", "k", "outer")
    assert (
        merged.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 15_000
    )


def test_pattern_counts_count_rows_and_drop_null_groups(table):
    df = table(
        "grp string, text string, weight double",
        *[
            ("a", "cat cat", 2),
            ("a", "Dog", 3),
            ("a", None, 5),
            ("b", "catalog dog", 7),
            ("b", "cat", NAN),
            (None, "cat", 11),
        ],
    )
    counts = counting.pattern_counts(
        df,
        "text",
        ["cat", "dog", TextPattern("DOG", ignore_case=True)],
        "grp",
        sort=True,
    )
    assert counts.columns == ["grp", "cat_count", "dog_count", "DOG_count_2"]
    assert [tuple(row) for row in counts.collect()] == [("a", 1, 0, 1), ("b", 2, 1, 1)]
    assert_rows_equal(
        counting.pattern_counts(df, "text", ["cat", "d.g"], "grp", "weight"),
        [("a", 2.0, 0.0), ("b", 7.0, 7.0)],
    )
    with_counts_df = counting.attach_pattern_counts(df, "text", ["d.g"], "grp").drop(
        "text", "weight"
    )
    assert_rows_equal(with_counts_df, [("a", 0)] * 3 + [("b", 1)] * 2 + [(None, None)])


def test_frequency_range_bounds_are_exclusive(table):
    df = table("name string", *[(name,) for name in "abbccdddeeee"])
    assert_rows_equal(
        counting.top_values_in_frequency_range(
            df, "name", lower=1, upper=4, max_values=2
        ),
        [("d", 3, 1), ("b", 2, 2)],
    )


@pytest.mark.parametrize("max_broadcast_rows", [1, 100], ids=["filtered", "broadcast"])
def test_semi_join_keeps_duplicates_and_drops_null_keys(table, max_broadcast_rows):
    df = table(
        "_word string, `a.b` long, _wanted int",
        ("x", 1, 0),
        ("x", 1, 0),
        ("y", 2, 1),
        ("z", None, 1),
    )
    keys_df = table("`a.b` int", (1,), (1,), (7,), (None,))
    assert_rows_equal(
        joins.semi_join_by_key(df, "a.b", keys_df, max_broadcast_rows),
        [("x", 1, 0)] * 2,
    )
    assert joins.semi_join_by_key(df, "a.b", df, max_broadcast_rows).count() == 3
    assert joins.semi_join_by_key(
        df, "a.b", keys_df.limit(0), max_broadcast_rows
    ).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = joins.bloom_filter_by_keys(
        spark.range(200_000), "id", spark.range(0, 200_000, 25), n_words=1000
    )
    n_matches, n_false_positives = filtered_df.agg(
        F.count_if(F.col("id") % 25 == 0), F.count_if(F.col("id") % 25 != 0)
    ).first()
    assert n_matches == 8000 and n_false_positives < 0.04 * 192_000


def test_semi_join_with_few_keys_avoids_shuffle(spark, no_broadcast, capsys):
    joins.semi_join_by_key(spark.range(1000), "id", spark.range(10)).explain()
    assert "hashpartitioning" not in capsys.readouterr().out
