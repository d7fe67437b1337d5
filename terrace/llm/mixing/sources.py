"""Allocate a token budget across sources by weight, and select the documents that fill each allocation.

Documents are counted by source and exact length. That small histogram determines how many documents of
each length to select per source, and a seeded ordering within each length determines which ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    isnan,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from terrace.llm.common.arrays import prefix_sums
from terrace.llm.common.cluster import (
    broadcast_if_small,
    repartition_if_small,
    prepare_workers,
    materialize,
    stored_steps,
)
from terrace.llm.common.documents import sanitize_text
from terrace.llm.common.words import word_count
from terrace.llm.mixing.knapsack import fit_budget

# Each (source, length) group is salted into this many slices for ranking, to avoid skew on common lengths.
_NUM_SLICES = 256

# A row with a source's key and statistics takes about 200 bytes in a hash table.
_MAX_BROADCAST_ROWS = 300_000

_LENGTH_KEYS = ["source_key", "size"]
_SLICE_KEYS = [*_LENGTH_KEYS, "slice"]


def cycling_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    order = asc_nulls_last("source")
    distinct_sources = docs.select(col("source").cast("string")).distinct()
    # The lower 33 bits of monotonically_increasing_id hold the row index within the partition.
    position_cols = {
        "range": spark_partition_id(),
        "place_in_range": monotonically_increasing_id() % 2**33,
    }
    sorted_sources = distinct_sources.repartitionByRange(order).sortWithinPartitions(
        order
    )
    sources = materialize(sorted_sources.withColumns(position_cols), "sources")
    sizes = dict(sources.groupBy("range").count().collect())
    partition_offsets = lit(
        prefix_sums(
            np.array([sizes.get(i, 0) for i in range(max(sizes, default=0))], int)
        )
    )
    source_index = get(partition_offsets, "range") + col("place_in_range")
    weight = get(lit(np.array(cycle, float)), (source_index % len(cycle)).cast("int"))
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    count_tokens: Callable[[Column], Column] = word_count,
    carried: Sequence[str] = ("doc_id", "source"),
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` go into the mix, given a ``weight`` per ``source``.

    The budget is ``share`` times the total token count, split across sources by weight. Each target is capped
    at ``max_epochs`` times its source's size, and the excess is redistributed by weight. The result has the
    ``carried`` columns in a ``row`` struct, plus ``size``, ``source_size``, ``target``, ``copies`` and
    ``taken`` (the number of tokens the row contributes).

    A null source is treated like any other. Sources without a positive weight get no budget, and duplicate
    weights are summed. Null or zero-token texts are never selected. Each row is a separate document, even
    if its id is null or duplicated. The selection depends on the seed and is independent of partitioning.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "the share cannot be negative, and max_epochs must be positive"
        )
    prepare_workers(docs.sparkSession)
    sample_hash = xxhash64(lit(seed), "doc_id", col("text").cast("string"))
    sized_docs = docs.select(
        struct(*carried).alias("row"),
        _source_key(),
        # If this were nullable, Spark would count every text's tokens again for the null filter before the join.
        coalesce(count_tokens(sanitize_text()).cast("long"), lit(0)).alias("size"),
        sample_hash.alias("draw"),
        pmod(sample_hash, lit(_NUM_SLICES)).alias("slice"),
    )
    slices = materialize(_count_slices(sized_docs), "mix-slices")
    length_counts = slices.where("earlier = 0").select(*_LENGTH_KEYS, "of_length")
    with stored_steps(docs.sparkSession, "mix") as checkpoint:
        budgets = _allocate_token_budgets(
            checkpoint(_compute_source_weights(length_counts, weights)),
            share,
            max_epochs,
        )
        with_budgets = length_counts.join(
            broadcast_if_small(budgets, _MAX_BROADCAST_ROWS), "source_key"
        )
        selections = materialize(
            _fit_source_budgets(with_budgets, max_epochs, seed).drop("of_length"),
            "mix-takes",
        )

    quotas = slices.join(
        broadcast_if_small(selections, _MAX_BROADCAST_ROWS), _LENGTH_KEYS
    )
    rank = col("earlier") + row_number().over(
        Window.partitionBy(*_SLICE_KEYS).orderBy("draw")
    )
    copies = expr("takes div of_length") + (
        rank <= col("takes") % col("of_length")
    ).cast("long")
    mix_plan = sized_docs.join(quotas, _SLICE_KEYS).select(
        "row", "size", "source_size", "target", copies.alias("copies")
    )
    return mix_plan.withColumn("taken", col("copies") * col("size"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, **plan_options: object
) -> DataFrame:
    """Return the mixed corpus: each row, with all its columns, repeated as many times as ``plan_mix`` specifies."""
    mix_plan = repartition_if_small(
        plan_mix(docs, weights, carried=["*"], **plan_options)
    )
    return mix_plan.select(inline(array_repeat("row", col("copies").cast("int"))))


def _count_slices(docs: DataFrame) -> DataFrame:
    """Count documents in each slice's (source, length) group (``of_length``) and its preceding slices (``earlier``)."""
    counts = docs.groupBy(*_SLICE_KEYS).agg(count("*").alias("docs"))
    window = Window.partitionBy(*_LENGTH_KEYS)
    offset = F.sum("docs").over(window.orderBy("slice")) - col("docs")
    return counts.select(
        *_SLICE_KEYS,
        F.sum("docs").over(window).alias("of_length"),
        offset.alias("earlier"),
    )


def _source_key() -> Column:
    """Return a fixed-width, non-null join key for ``source``."""
    return coalesce(md5(col("source").cast("string")), lit("")).alias("source_key")


def _compute_source_weights(length_counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the ``source_size`` and ``weight`` of each source that has documents."""
    weight = col("weight").cast("double")
    valid_weights = weights.where((weight > 0) & ~isnan(weight)).select(
        _source_key(), weight
    )
    sums = F.sum(col("size") * col("of_length")).alias("source_size"), zeroifnull(
        F.sum(weight)
    ).alias("weight")
    return (
        length_counts.unionByName(valid_weights, allowMissingColumns=True)
        .groupBy("source_key")
        .agg(*sums)
        .dropna()
    )


def _allocate_token_budgets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise tokens per unit weight until uncapped sources absorb the capped ones' excess."""
    cap = max_epochs * col("source_size")
    weight = col("weight")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level > cap
        remaining = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        n_capped, next_level = sources.agg(
            count_if(is_capped), try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if n_capped <= prev_n_capped or next_level is None:
            return sources.withColumn("target", least(weight * level, cap))
        level, prev_n_capped = next_level, n_capped


def _fit_source_budgets(
    length_counts: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Add ``takes``, the copies to select per length. A source with n tokens has at most sqrt(2n) distinct lengths."""

    def fit_source(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        sizes = source["size"].to_numpy()
        counts = source["of_length"].to_numpy()
        selected = np.zeros(len(sizes), np.int64)
        nonempty = sizes > 0
        if nonempty.any():
            rng = np.random.default_rng(
                [seed % 2**64, *source["source_key"][0].as_py().encode()]
            )
            selected[nonempty] = fit_budget(
                sizes[nonempty],
                counts[nonempty],
                round(source["target"][0].as_py()),
                max_epochs,
                rng,
            )
        return source.drop_columns("weight").append_column("takes", pa.array(selected))

    schema = "source_key string, size long, of_length long, source_size long, target double, takes long"
    return length_counts.groupBy("source_key").applyInArrow(fit_source, schema)
