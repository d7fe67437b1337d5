"""Equi-joins that handle skewed join keys.

Adaptive query execution cannot split a skewed join whose other side was just aggregated on the join
keys, which is the usual case here. Hot keys are therefore detected up front and salted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from terrace.functions.sqltext import is_in_list, quote, type_name

# The size limit for this library's explicit broadcasts, and the per-row overhead of a broadcast.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_ROW = 48

# One task merges the sketches of a global aggregate, so their number must not grow with the data.
MAX_SKETCHES = 10_000

# A key is hot when it has at least this many rows and would fill half an average shuffle partition.
_MIN_HOT_KEY_ROWS = 5_000

# Expected number of sampled rows for a key at the hot-key threshold. This sets the sampling fraction.
_SAMPLED_ROWS_PER_HOT_KEY = 200


@dataclass(frozen=True)
class KeyProfile:
    """A table's row count and the hashes of its hot keys, which are too frequent for one task."""

    rows: int
    hot: tuple[int, ...]


@dataclass(frozen=True)
class BatchSize:
    """A batch's row count, distinct key count and estimated in-memory size in bytes."""

    rows: int
    keys: int
    bytes: int

    @property
    def has_repeated_keys(self) -> bool:
        return self.keys < self.rows

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes + self.rows * _BYTES_PER_ROW <= MAX_BROADCAST_BYTES


def profile_keys(rows: DataFrame, keys: Sequence[str]) -> KeyProfile:
    """Count rows and detect hot keys by sampling. Hot keys number at most about twice the shuffle partitions."""
    row_count = rows.count()
    hot_threshold = max(
        row_count / (2 * get_shuffle_partitions(rows)), _MIN_HOT_KEY_ROWS
    )
    if row_count <= hot_threshold:
        return KeyProfile(row_count, ())
    sample_df = rows.selectExpr(f"{_key_hash(rows, keys)} AS key_hash").sample(
        _SAMPLED_ROWS_PER_HOT_KEY / hot_threshold, 0
    )
    hot_keys_df = (
        sample_df.groupBy("key_hash")
        .count()
        .where(col("count") >= _SAMPLED_ROWS_PER_HOT_KEY)
    )
    return KeyProfile(
        row_count, tuple(key_hash for key_hash, _ in hot_keys_df.collect())
    )


def has_hot_key(rows: DataFrame, keys: Sequence[str], profile: KeyProfile) -> Column:
    """Return a predicate that matches the hot keys ``profile_keys`` detected in ``rows``."""
    return is_in_list(_key_hash(rows, keys), profile.hot)


def measure_batch(batch: DataFrame, keys: Sequence[str]) -> BatchSize:
    """Measure a batch's size. Only key hashes are shuffled, so a rare collision can undercount distinct keys."""
    row_bytes = " + ".join(
        _estimate_bytes_sql(quote(column.name), column.dataType)
        for column in batch.schema
    )
    agg_exprs = (
        "count(1)",
        f"count(DISTINCT {_key_hash(batch, keys)})",
        f"coalesce(sum({row_bytes}), 0)",
    )
    return BatchSize(*batch.selectExpr(*agg_exprs).collect()[0])


def lookup(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table ``side`` of any size with few rows per key.

    ``how`` is left, inner, left_semi or left_anti. Hot keys are salted by input partition ID, which
    spreads even identical rows and is stable across task retries; the matching lookup rows are
    replicated for every salt value. Spark still broadcasts ``side`` if it is small enough.
    Pass ``profile`` to reuse the result of ``profile_keys`` on ``rows``.
    """
    hot_hashes = (profile or profile_keys(rows, keys)).hot
    if not hot_hashes:
        return join_on(rows, side, keys, how, null_safe=null_safe)
    num_salts = when(
        is_in_list(_key_hash(rows, keys), hot_hashes), 4 * get_shuffle_partitions(rows)
    ).otherwise(1)
    salted_df = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = side.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join_on(
        salted_df, replicated_df, [*keys, "_salt"], how, null_safe=null_safe
    ).drop("_salt")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join on identically named keys without salting, keeping the left key columns in their original positions."""
    right_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    equality_op = "<=>" if null_safe else "="
    join_conditions = [
        expr(f"{quote(key)} {equality_op} {alias}")
        for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def _key_hash(reference_df: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL to hash the keys. Hashes are type-dependent, so both join sides cast to ``reference_df``'s types."""
    types = {
        column.name.lower(): type_name(column.dataType)
        for column in reference_df.schema
    }
    return (
        "xxhash64("
        + ", ".join(f"try_cast({quote(key)} AS {types[key.lower()]})" for key in keys)
        + ")"
    )


def _estimate_bytes_sql(value: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-memory size in bytes, erring on the high side."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimate_bytes_sql(f"{value}.{quote(f.name)}", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, (ArrayType, MapType, VariantType)):
        return f"32L + 8L * coalesce(octet_length(string({value})), 0)"
    return "8L"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
