"""Data quality jobs: quarantine, replay, quality gates and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from terrace.functions.sqltext import quote_all
from terrace.operators.cleaning import is_clean, with_ratio
from terrace.operators.dedup import keep_latest
from terrace.operators.expectations import (
    TRIP_EXPECTATIONS,
    Expectation,
    get_failing_rows,
    fails_any,
    meets_all,
)
from terrace.operators.joins import lookup, profile_keys
from terrace.plans.layers import BRONZE, GOLD, SILVER
from terrace.schemas import TRIP_KEY
from terrace.tables.definition import Definition
from terrace.tables.folders import staged
from terrace.tables.merge import upsert
from terrace.tables.store import Store

QUARANTINE = "quarantine"
VERDICTS = "delivery_verdicts"
HELD_DELIVERIES = "held_deliveries"


def quarantine_invalid_rows(
    bronze_df: DataFrame,
    store: Store,
    expectations: Sequence[Expectation] = TRIP_EXPECTATIONS,
    once_per: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite silver with the rows that pass all expectations, and quarantine with the rest.

    If ``once_per`` is set, quarantined rows are deduplicated on those columns. Partition both tables if
    they will be merge targets, as in ``replay_quarantine``.
    """
    invalid_df = get_failing_rows(bronze_df, expectations)
    quarantined_df = (
        keep_latest(invalid_df, once_per, order=()) if once_per else invalid_df
    )
    for name, df in (
        (SILVER, with_ratio(bronze_df.where(meets_all(expectations)))),
        (QUARANTINE, quarantined_df),
    ):
        store.table(name).overwrite(
            df, definition=Definition(df.schema, partition_by) if partition_by else None
        )


def replay_quarantine(
    store: Store,
    corrections_df: DataFrame,
    expectations: Sequence[Expectation] = TRIP_EXPECTATIONS,
) -> DataFrame:
    """Release the quarantined trips whose latest correction passes all expectations.

    Corrections are upserted into silver before their records are deleted from quarantine, so an
    interrupted replay is safe to retry. Returns each record's ``outcome`` with its correction.
    """
    silver = store.table(SILVER)
    quarantine = store.table(QUARANTINE)
    quarantined_df = quarantine.read().select("record_id", "trip_id")
    latest_df = keep_latest(corrections_df.where("trip_id <> ''"), TRIP_KEY)
    is_valid = meets_all(expectations)
    valid_corrections_df = latest_df.where(is_valid).join(
        quarantined_df.select("trip_id").distinct(), "trip_id", "left_semi"
    )
    with staged(with_ratio(valid_corrections_df)) as released_df:
        if not released_df.isEmpty():
            upsert(silver, released_df, TRIP_KEY, is_stored=True)
            upsert(
                quarantine,
                released_df.select("trip_id"),
                TRIP_KEY,
                delete_when=True,
                is_stored=True,
            )

    outcomes_df = latest_df.select(
        "trip_id",
        when(is_valid, "released").otherwise("still_invalid").alias("outcome"),
        col("record_id").alias("correction_id"),
        "fare_amount",
        "trip_distance",
        "pickup_zip",
    )
    return lookup(quarantined_df, outcomes_df, TRIP_KEY).fillna(
        {"outcome": "no_correction"}
    )


def apply_delivery_quality_gate(
    df: DataFrame,
    store: Store,
    delivery_keys: Sequence[str],
    allowed_failure_share: float,
    expectations: Sequence[Expectation] = TRIP_EXPECTATIONS,
) -> None:
    """Overwrite silver with the valid rows of deliveries whose failure rate is within the threshold.

    A delivery is the set of rows with the same ``delivery_keys`` values. Rejected deliveries are written
    in full to ``held_deliveries``, and ``delivery_verdicts`` records the counts behind each decision.
    """
    # Use a fraction to avoid floating-point error: a threshold of 0.2 must accept a failure rate of exactly 1/5.
    threshold = Fraction(allowed_failure_share).limit_denominator(100_000)
    if not 0 <= threshold <= 1:
        raise ValueError("the allowed failure share must lie between 0 and 1")
    total_count = count("*")
    failed_count = count_if(fails_any(expectations))
    gate_results_df = df.groupBy(*quote_all(delivery_keys)).agg(
        total_count.alias("total_rows"),
        failed_count.alias("failed_rows"),
        (
            failed_count * threshold.denominator <= total_count * threshold.numerator
        ).alias("accepted"),
    )
    store.table(VERDICTS).overwrite(gate_results_df)

    rejected_keys_df = (
        store.read(VERDICTS).where("NOT accepted").select(*quote_all(delivery_keys))
    )
    key_profile = profile_keys(df, delivery_keys)
    accepted_df = lookup(
        df.where(meets_all(expectations)),
        rejected_keys_df,
        delivery_keys,
        "left_anti",
        null_safe=True,
        profile=key_profile,
    )
    store.table(SILVER).overwrite(with_ratio(accepted_df))
    store.table(HELD_DELIVERIES).overwrite(
        lookup(
            df,
            rejected_keys_df,
            delivery_keys,
            "left_semi",
            null_safe=True,
            profile=key_profile,
        )
    )


def reconcile_layers(store: Store, keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """Reconcile row counts across layers per pickup ZIP, assuming silver keeps the latest valid row per key.

    Dropped-row counts are derived from bronze alone and the other counts come from their own tables,
    so a lost row shows up as a count mismatch. Duplicates are counted by adding one for every valid
    row and subtracting one for the row retained per key.
    """
    bronze_df = store.read(BRONZE)
    is_valid = is_clean().eqNullSafe(True)
    has_zip = isnotnull("pickup_zip")
    deduplicated_df = keep_latest(bronze_df.where(is_clean() & has_zip), keys)
    count_dfs = [
        bronze_df.select(
            "pickup_zip",
            lit(1).alias("bronze_rows"),
            when(~is_valid, 1).alias("dropped_invalid"),
            when(is_valid & ~has_zip, 1).alias("dropped_no_zip"),
            when(is_valid & has_zip, 1).alias("dropped_duplicate"),
        ),
        deduplicated_df.select("pickup_zip", lit(-1).alias("dropped_duplicate")),
        store.read(SILVER).select("pickup_zip", lit(1).alias("silver_rows")),
        store.read(GOLD).select("pickup_zip", col("total_trips").alias("gold_trips")),
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), count_dfs
    )
    return (
        combined_df.groupBy("pickup_zip")
        .agg(*(F.sum(name).alias(name) for name in combined_df.columns[1:]))
        .fillna(0)
    )
