"""Link documents with similar shingle sets and group them into connected components.

Uses adaptive prefix filtering (Wang, Li and Feng, 2012). With shingles sorted by ascending frequency, two
sets of size about n with similarity at least t share one of their first n - ceil(t n) + 1 shingles, the
*head*. If both prefixes are extended by m - 1 shingles, they share at least m. Each document uses the m
with the lowest estimated cost, and a pair is verified only if it has that many matches.

1. Drop shingles that occur in only one document. A document whose head is left empty has no links.
2. Collapse documents with the same size and remaining shingles (the ``twin`` key) into one *representative*.
   These are exact duplicates, or duplicates that differ only in unique text, such as a date or a number.
3. Assign each head shingle a *leader*, the smallest id that has it, and form candidate groups by leader.
   Near-duplicates fall into only one or two groups, however many shingles they share.
4. In large groups, link the members close to the centroid as a *clique*, without pairwise comparisons.
5. Partition groups into blocks. Each pair of blocks, unless both belong to the same clique, is a *tile* of
   bounded size that any task can process.
6. Compute connected components from the cliques and tiles, which emit a link count and one edge per document.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from terrace.llm.common.cluster import (
    broadcast_if_small,
    prepare_workers,
    materialize,
    stored_steps,
)
from terrace.llm.common.documents import deduplicate_by_id, sanitize_text
from terrace.llm.common.stalls import idle_worker_timeout
from terrace.llm.jaccard.cliques import link_cliques
from terrace.llm.jaccard.shingles import (
    get_shingle_set_sizes,
    find_shared_shingles,
    compute_shingle_stats,
)
from terrace.llm.jaccard.tiles import LINKS_SCHEMA, link_tile
from terrace.operators.components import connected_components
from terrace.session import LineageCut

# Approximate limits on documents and shingles per block, which bound a tile's memory use.
_BLOCK_DOCUMENTS, _BLOCK_SHINGLES = 1024, 128_000

# Start with smaller blocks so that groups of a few thousand documents also run in parallel on many cores.
_SMALL_BLOCK_DOCUMENTS = 64
_MOST_SMALL_BLOCKS = 32


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    max_matches: int = 8,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component. There are no false negatives, and shingles
    are compared by 64-bit hash. ``max_matches`` affects only performance, never the result.

    Null texts and texts with no words have no links. Rows are deduplicated by id, keeping the
    lexicographically greatest text. A row with a null id has no links and a null component.
    """
    if not 0 < threshold <= 1 or min(shingle_words, max_matches) < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and shingle_words and max_matches must be positive"
        )
    rational_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    prepare_workers(docs.sparkSession)
    with stored_steps(docs.sparkSession, "jaccard") as checkpoint:
        with idle_worker_timeout(docs.sparkSession):
            shingle_stats = checkpoint(compute_shingle_stats(texts, shingle_words))
            shared_shingles = checkpoint(
                find_shared_shingles(texts, shingle_stats, shingle_words)
            )
        sizes = get_shingle_set_sizes(shingle_stats)
        candidates = checkpoint(
            choose_prefixes(shared_shingles, sizes, rational_threshold, max_matches)
        )
        representatives = checkpoint(
            _collapse_equivalent_docs(candidates, rational_threshold)
        )
        members = checkpoint(_build_candidate_groups(representatives, checkpoint))
        cliques = checkpoint(
            link_cliques(
                representatives,
                members,
                rational_threshold,
                _SMALL_BLOCK_DOCUMENTS,
                checkpoint,
            )
        )
        tiles = _replicate_to_tiles(
            representatives, members, cliques, checkpoint
        ).groupBy("leader", "low", "high")
        links = checkpoint(
            tiles.applyInArrow(
                lambda tile: link_tile(tile, rational_threshold), LINKS_SCHEMA
            )
        ).unionByName(cliques)
        linked = candidates.select("doc_id", "twin").join(
            checkpoint(_expand_components_to_docs(representatives, links, checkpoint)),
            "twin",
        )
        result = sizes.join(linked, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
        return materialize(result, "jaccard-components")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each component and all rows with a null id, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = (
        jaccard_join(docs, threshold, shingle_words)
        .where("doc_id <> component_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def choose_prefixes(
    shared_shingles: DataFrame, sizes: DataFrame, threshold: Fraction, max_matches: int
) -> DataFrame:
    """Return the documents that could have a link, each with its shared ``shingles`` by ascending frequency.

    The first ``head`` shingles form the head, and the prefix extends it by ``matches - 1``. A prefix whose
    shingles occur p times in other documents costs p to probe. It yields at most p / matches candidates,
    each of which costs the document's size to verify.
    """
    by_doc = shared_shingles.repartition("doc_id").groupBy("doc_id")
    sorted_shingles = by_doc.agg(
        sort_array(collect_list(struct("docs", "shingle"))).alias("ordered")
    )
    min_overlap = expr(
        f"(size * {threshold.numerator} - 1) div {threshold.denominator} + 1"
    ).cast("int")
    candidates = (
        sorted_shingles.join(sizes, "doc_id")
        .withColumn("head", size("ordered") - min_overlap + 1)
        .where("head > 0")
    )

    def estimate_cost(matches: Column) -> Column:
        prefix = F.slice("ordered", 1, col("head") + matches - 1)
        probes = aggregate(
            prefix, lit(0.0), lambda acc, shingle: acc + shingle.docs - 1
        )
        return struct(
            (probes * (1 + col("size") / matches)).alias("cost"),
            matches.alias("matches"),
        )

    costs = transform(
        sequence(lit(1), least(min_overlap, lit(max_matches))), estimate_cost
    )
    shingles = col("ordered.shingle")
    equivalence_key = struct(
        *(
            xxhash64(lit(half), "size", shingles).alias(half)
            for half in ("upper", "lower")
        )
    )
    matches = array_min(costs).matches.alias("matches")
    return candidates.select(
        "doc_id",
        equivalence_key.alias("twin"),
        "size",
        "head",
        matches,
        shingles.alias("shingles"),
    )


def _collapse_equivalent_docs(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per equivalence class: its smallest id, number of ``copies`` and whether those are linked."""
    common_cols = [
        any_value(name).alias(name) for name in ("size", "head", "matches", "shingles")
    ]
    representatives = candidates.groupBy("twin").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *common_cols
    )
    overlap = size("shingles").cast("long")
    are_linked = threshold.denominator * overlap >= threshold.numerator * (
        2 * col("size") - overlap
    )
    return representatives.withColumn("are_linked", are_linked)


def _build_candidate_groups(
    representatives: DataFrame, checkpoint: LineageCut
) -> DataFrame:
    """Return one row per ``doc_id`` and ``leader``, with its ``weight`` and head shingles under that leader (``led``).

    Here and below, the small side of each join is checkpointed first, because Spark only splits skewed
    join keys when it shuffles both sides for that join.
    """
    head_shingle = explode(F.slice("shingles", 1, col("head"))).alias("shingle")
    heads = representatives.select(
        "doc_id", size("shingles").alias("weight"), head_shingle
    )
    by_shingle = heads.groupBy("shingle").agg(
        F.min("doc_id").alias("leader"), count("*").alias("docs")
    )
    leaders = checkpoint(by_shingle.where("docs > 1").drop("docs"))
    by_member = heads.join(leaders, "shingle").groupBy("doc_id", "leader", "weight")
    return by_member.agg(collect_list("shingle").alias("led"))


def _replicate_to_tiles(
    representatives: DataFrame,
    members: DataFrame,
    cliques: DataFrame,
    checkpoint: LineageCut,
) -> DataFrame:
    """Replicate each row to its tiles, which are keyed by ``leader`` and two block ids, ``low`` and ``high``."""
    labeled_members = members.join(cliques, "doc_id", "left").withColumn(
        "clique", coalesce("root", "doc_id")
    )
    with_block_plan = labeled_members.join(
        checkpoint(_plan_blocks(labeled_members)), "leader"
    ).join(representatives, "doc_id")

    in_main_clique = col("clique") == col("main_clique")
    id_hash = xxhash64("doc_id")
    num_mixed = col("mixed_blocks")
    block = when(in_main_clique, num_mixed + pmod(id_hash, "main_blocks")).otherwise(
        pmod(id_hash, num_mixed)
    )
    num_tiles = when(in_main_clique, num_mixed).otherwise(
        num_mixed + col("main_blocks")
    )
    replicated = with_block_plan.withColumn("block", block).withColumn(
        "other", explode(sequence(lit(0), num_tiles - 1))
    )
    tile_key = (
        "leader",
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
    )
    return replicated.select(
        *tile_key,
        "block",
        "doc_id",
        "clique",
        "copies",
        "size",
        "head",
        "matches",
        "shingles",
        "led",
    )


def _plan_blocks(labeled_members: DataFrame) -> DataFrame:
    """Count each group's blocks: ``main_blocks`` for its ``main_clique`` and ``mixed_blocks`` for the other members.

    The main clique must fill a block. Groups made up of a single clique need no comparisons and are dropped.
    """
    aggregations = count("*").alias("documents"), F.sum("weight").alias("weight")
    by_clique = labeled_members.groupBy("leader", "clique").agg(*aggregations)
    main_clique = F.max(
        when(
            col("documents") >= _SMALL_BLOCK_DOCUMENTS,
            struct("documents", "weight", "clique"),
        )
    )
    main_docs = zeroifnull(main_clique.documents)
    main_weight = zeroifnull(main_clique.weight)
    groups = by_clique.groupBy("leader").agg(
        count("*").alias("cliques"),
        main_clique.clique.alias("main_clique"),
        _count_blocks(main_docs, main_weight).alias("main_blocks"),
        _count_blocks(
            F.sum("documents") - main_docs, F.sum("weight") - main_weight
        ).alias("mixed_blocks"),
    )
    return groups.where("cliques > 1").drop("cliques")


def _count_blocks(documents: Column, weight: Column) -> Column:
    small_blocks = least(documents / _SMALL_BLOCK_DOCUMENTS, lit(_MOST_SMALL_BLOCKS))
    return least(
        ceil(
            greatest(
                small_blocks, documents / _BLOCK_DOCUMENTS, weight / _BLOCK_SHINGLES
            )
        ),
        documents,
    )


def _expand_components_to_docs(
    representatives: DataFrame, links: DataFrame, checkpoint: LineageCut
) -> DataFrame:
    """Return the ``component_id`` and per-document ``n_links`` of each equivalence class with at least one link."""
    labels = checkpoint(
        connected_components(links.select("doc_id", "root"), checkpoint)
    )
    min_ids = checkpoint(
        labels.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    doc_components = labels.join(min_ids, "component").select(
        col("node").alias("doc_id"), "smallest"
    )
    external_links = (
        links.groupBy("doc_id")
        .agg(F.sum("links").alias("links"))
        .join(doc_components, "doc_id")
    )
    n_links = coalesce("links", lit(0)) + when(
        col("are_linked"), col("copies") - 1
    ).otherwise(0)
    component_id = coalesce("smallest", "doc_id").alias("component_id")
    link_counts = representatives.join(external_links, "doc_id", "left").select(
        "twin", component_id, n_links.alias("n_links")
    )
    return link_counts.where("n_links > 0")
