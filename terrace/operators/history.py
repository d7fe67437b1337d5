"""Build SCD Type 2 history, with version numbers and validity intervals, from timestamped records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    when,
    zeroifnull,
)

from terrace.functions.sqltext import named, quote, quote_all
from terrace.operators.dedup import keep_latest
from terrace.operators.joins import has_hot_key, profile_keys

VERSION = "version_number"
VALID_TO = "valid_to"


def build_scd2_versions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Return each key's first record and every change to ``tracked_cols``, with ``VERSION`` and ``VALID_TO``.

    Keys and timestamps must not be null. Rows that share both are deduplicated to the one with the greatest
    ``ties`` values. If a key's first record already has a ``VERSION``, numbering continues from it. Change
    detection is null-safe and treats NaN as equal to NaN.

    Most rows are shuffled once. Hot keys are sorted within hourly buckets, which are then linked using one
    summary row per bucket, so even a key with a third of all rows is spread over many tasks.
    """

    def deduplicate(subset_df: DataFrame) -> DataFrame:
        return keep_latest(subset_df, [*keys, time_col], [time_col, *ties])

    profile = profile_keys(df, keys)
    is_hot = has_hot_key(df, keys, profile)
    versions_df = _build_versions_by_key(
        deduplicate(df.where(~is_hot).repartition(*quote_all(keys))),
        keys,
        time_col,
        tracked_cols,
    )
    if not profile.hot:
        return versions_df
    return versions_df.unionByName(
        _build_versions_by_hour(
            deduplicate(df.where(is_hot)), keys, time_col, tracked_cols
        )
    )


def _build_versions_by_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    key_window = Window.partitionBy(*quote_all(keys)).orderBy(quote(time_col))
    tracked_values = struct(*quote_all(tracked_cols))
    version_offset = zeroifnull(F.max(VERSION).over(key_window) - 1)
    version = version_offset + row_number().over(key_window)
    valid_to = lead(named(time_col)).over(key_window)
    return (
        df.withColumn(
            "_repeats", tracked_values.eqNullSafe(lag(tracked_values).over(key_window))
        )
        .where("NOT _repeats")
        .drop("_repeats")
        .withColumns({VERSION: version.cast("int"), VALID_TO: valid_to})
    )


def _build_versions_by_hour(
    df: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    packed_df = df.select(
        struct(*quote_all(keys)).alias("key"),
        expr(f"unix_seconds({quote(time_col)}) div 3600").alias("hour"),
        named(time_col).alias("time"),
        struct("*").alias("row"),
    )
    tracked_values = struct(*(col("row")[name].alias(name) for name in tracked_cols))
    hour_window = Window.partitionBy("key", "hour").orderBy("time")
    changes_df = (
        packed_df.withColumn(
            "repeats", tracked_values.eqNullSafe(lag(tracked_values).over(hour_window))
        )
        .where("NOT repeats")
        .withColumns(
            {
                "place": row_number().over(hour_window),
                "next_time": lead("time").over(hour_window),
            }
        )
    )

    is_first = col("place") == 1
    is_last = isnull("next_time")
    buckets_df = changes_df.groupBy("key", "hour").agg(
        count("*").alias("changes"),
        F.min("time").alias("first_time"),
        F.min("next_time").alias("second_time"),
        any_value(when(is_first, tracked_values), True).alias("first"),
        any_value(when(is_last, tracked_values), True).alias("last"),
        F.max(col("row")[VERSION]).alias("given_number"),
    )
    linked_df = changes_df.join(_link_hour_buckets(buckets_df), ["key", "hour"]).where(
        ~(is_first & col("continues"))
    )
    version = col("numbered_before") + col("place") - col("continues").cast("int")
    valid_to = coalesce("next_time", "next_opening")
    row = (
        col("row").withField(VERSION, version.cast("int")).withField(VALID_TO, valid_to)
    )
    return linked_df.select(row.alias("row")).select("row.*")


def _link_hour_buckets(buckets_df: DataFrame) -> DataFrame:
    """Return, per bucket, whether it ``continues`` a version, its version offset and the next version's start time."""
    asc_window, desc_window = (
        Window.partitionBy("key").orderBy(direction("hour"))
        for direction in (asc, desc)
    )
    earlier_hours, later_hours = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (asc_window, desc_window)
    )
    is_continuation = col("continues")
    prior_version_count = zeroifnull(
        F.sum(col("changes") - is_continuation.cast("int")).over(earlier_hours)
    )
    return buckets_df.withColumn(
        "continues", col("first").eqNullSafe(lag("last").over(asc_window))
    ).select(
        "key",
        "hour",
        is_continuation,
        (
            zeroifnull(F.max("given_number").over(asc_window) - 1) + prior_version_count
        ).alias("numbered_before"),
        F.min(when(is_continuation, col("second_time")).otherwise(col("first_time")))
        .over(later_hours)
        .alias("next_opening"),
    )
