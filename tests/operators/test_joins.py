import pytest
from pyspark.sql.functions import lit, repeat

from terrace.operators.changes import find_ambiguous_keys, describe_changes
from terrace.operators.joins import join_on, lookup, measure_batch, profile_keys
from terrace.session import temporary_settings
from tests.support import NAN, assert_rows_equal, make_df, count_rows_per_partition

NUM_ROWS = 60_000


@pytest.fixture
def without_broadcasts(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with skewed join keys: one third are 0, one third are null and the rest are unique."""
    return spark.range(0, NUM_ROWS, 1, 32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def side(spark):
    return make_df(
        spark,
        "key INT, name STRING",
        [(0, "hot"), (None, "null"), (4, "rare"), (-1, "unused")],
    )


def test_profile_keys_detects_hot_keys(skewed):
    profile = profile_keys(skewed, ["key"])
    assert (profile.rows, len(profile.hot)) == (NUM_ROWS, 2)


def test_measure_batch_reports_rows_keys_and_bytes(skewed):
    size = measure_batch(skewed.withColumn("text", lit("x" * 100)), ["key"])
    assert (size.rows, size.keys) == (NUM_ROWS, NUM_ROWS // 3 + 2)
    assert 108 * NUM_ROWS <= size.bytes <= 200 * NUM_ROWS


def test_batch_of_few_wide_rows_exceeds_broadcast_limit(spark):
    size = measure_batch(
        spark.range(100).withColumn("text", repeat(lit("x"), 1_000_000)), ["id"]
    )
    assert not size.fits_broadcast


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("how", "null_safe"),
    [("left", False), ("inner", True), ("left_semi", False), ("left_anti", True)],
)
def test_salted_join_matches_unsalted_join(skewed, side, how, null_safe):
    salted_df, unsalted_df = (
        join(skewed, side, ["key"], how, null_safe=null_safe)
        for join in (lookup, join_on)
    )
    assert_rows_equal(salted_df, unsalted_df)


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_join_spreads_hot_keys_across_partitions(skewed, side):
    assert (
        max(count_rows_per_partition(join_on(skewed, side, ["key"], "left")))
        >= NUM_ROWS / 3
    )
    assert max(count_rows_per_partition(lookup(skewed, side, ["key"]))) < NUM_ROWS / 4


@pytest.mark.parametrize(("tasks", "hot_keys"), [(8, 0), (4_000, 1)])
def test_hot_key_threshold_depends_on_shuffle_partition_count(spark, tasks, hot_keys):
    df = spark.range(10_000_000).selectExpr("IF(id % 1000 = 0, -1, id) AS key")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        assert len(profile_keys(df, ["key"]).hot) == hot_keys


def test_only_duplicate_source_keys_present_in_target_are_ambiguous(spark):
    target_df = make_df(spark, "key STRING", [("a",), ("a",), ("a",), ("b",), (None,)])
    source_df = make_df(
        spark, "key STRING", [("a",), ("a",), ("b",), ("c",), ("c",), (None,), (None,)]
    )
    assert_rows_equal(find_ambiguous_keys(target_df, source_df, ["key"]), [("a", 2, 3)])
    assert_rows_equal(
        find_ambiguous_keys(target_df, source_df, ["key"], null_safe=True),
        [("a", 2, 3), (None, 2, 1)],
    )


def test_describe_changes_lists_changed_columns_in_target_schema_order(spark):
    target_rows = [("same", NAN, None, 1), ("both", 1.0, "x", 1), (None, 1.0, "x", 1)]
    source_rows = [
        ("same", None, NAN, 2),
        ("both", "X", None, 2),
        (None, "x", 1.0, 2),
        ("new", "x", 1.0, 2),
    ]
    target_df = make_df(
        spark, "key STRING, fare DOUBLE, zip STRING, stamp INT", target_rows
    )
    source_df = make_df(
        spark, "key STRING, zip STRING, fare DOUBLE, stamp INT", source_rows
    )
    assert_rows_equal(
        describe_changes(target_df, source_df, ["key"], ignore=["stamp"]).select(
            "key", "change_type", "changed_columns"
        ),
        [
            ("same", "unchanged", None),
            ("both", "updated", "fare,zip"),
            (None, "inserted", None),
            ("new", "inserted", None),
        ],
    )
