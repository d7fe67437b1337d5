import itertools
import random
import re
import string
from fractions import Fraction

import pytest

from terrace.llm import drop_near_duplicates, jaccard_join
from terrace.llm.jaccard import join, shingles
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(texts, percent, width):
    words = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))
        for text in texts
    ]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in words
    ]
    components, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return list(zip(range(len(texts)), map(len, shingle_sets), components, degrees))


def make_near_duplicate_corpus():
    """Build a corpus with edit chains, a near-duplicate cluster, exact duplicates, boilerplate and edge cases."""
    rng = random.Random(0)
    boilerplate = generate_text("line", 15)

    def apply_edits(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = rng.choice(["x", "y", str(rng.random())])
        return " ".join(words)

    edit_chain = itertools.accumulate(
        range(40),
        lambda text, _: apply_edits(text, 2),
        initial=generate_text("chain", 100),
    )
    cluster = (
        apply_edits(generate_text("crowd", 120), rng.randrange(4)) for _ in range(150)
    )
    templated = (
        f"{generate_text('form', length)} {suffix}"
        for suffix in range(5)
        for length in (10, 12, 13, 50)
    )
    truncated = (generate_text("cut", length) for length in range(1, 40))
    with_boilerplate = (
        f"{boilerplate} {generate_text(seed, seed % 12)}" for seed in range(80)
    )
    edge_cases = [
        None,
        "",
        "",
        " \t\n",
        "One two",
        "one\x0bTWO",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a " * 50,
        "a " * 5,
    ]
    texts = [
        *edit_chain,
        *cluster,
        *templated,
        *truncated,
        *with_boilerplate,
        *edge_cases,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("percent", "width", "max_matches"), [(80, 5, 8), (50, 2, 3), (100, 3, 1)]
)
def test_components_and_degrees_match_brute_force(
    spark, monkeypatch, percent, width, max_matches
):
    monkeypatch.setattr(shingles, "_LEAST_HOT_DOCUMENTS", 70)
    monkeypatch.setattr(join, "_BLOCK_DOCUMENTS", 20)
    texts = make_near_duplicate_corpus()
    result_df = jaccard_join(documents(spark, texts), percent / 100, width, max_matches)
    assert_rows_equal(result_df, brute_force_clusters(texts, percent, width))


def make_near_duplicates(prefix, num_words, num_edits, count):
    """Generate near-duplicates whose edits recur across texts, so their shared shingle sets differ."""
    rng = random.Random(num_edits)
    original = [f"{prefix}{i}" for i in range(num_words)]
    edit_positions = (rng.sample(range(num_words), num_edits) for _ in range(count))
    return [
        " ".join(word + "x" * (i in positions) for i, word in enumerate(original))
        for positions in edit_positions
    ]


def test_counts_are_exact_for_cliques_with_duplicates_and_boundary_neighbours(
    spark, monkeypatch
):
    monkeypatch.setattr(join, "_SMALL_BLOCK_DOCUMENTS", 8)
    # Two edits in 38 words give a Jaccard similarity of exactly 0.9 to the original.
    near_duplicates = [
        text
        for prefix in "ab"
        for num_edits in range(6)
        for text in make_near_duplicates(prefix, 38, num_edits, 30)
    ]
    texts = near_duplicates + near_duplicates[::7]
    assert_rows_equal(
        jaccard_join(documents(spark, texts), shingle_words=1),
        brute_force_clusters(texts, 80, 1),
    )


def test_near_duplicate_cluster_is_linked_without_pairwise_comparisons(
    spark, monkeypatch
):
    monkeypatch.setattr(
        join, "link_tile", lambda tile, similarity: pytest.fail("a tile was compared")
    )
    result_df = jaccard_join(documents(spark, make_near_duplicates("a", 300, 2, 3_000)))
    assert_rows_equal(result_df.drop("doc_id").distinct(), [(296, 0, 2_999)])


def test_prefix_extends_over_rare_shingles_and_stops_before_frequent_ones(spark):
    doc_frequencies = {1: [2] * 20, 2: [2] * 7 + [10_000] * 13, 3: [2] * 15}
    postings = [
        (doc_id, count, shingle)
        for doc_id, counts in doc_frequencies.items()
        for shingle, count in enumerate(counts)
    ]
    shared_df = make_df(spark, "doc_id BIGINT, docs BIGINT, shingle BIGINT", postings)
    sizes_df = make_df(
        spark,
        "doc_id BIGINT, size BIGINT",
        [(doc_id, 20) for doc_id in doc_frequencies],
    )
    prefixes_df = join.choose_prefixes(
        shared_df, sizes_df, Fraction(4, 5), max_matches=8
    )
    assert_rows_equal(
        prefixes_df.select("doc_id", "head", "matches"), [(1, 5, 8), (2, 5, 3)]
    )


def test_keeps_one_document_per_cluster_with_edge_case_ids_and_conflicting_columns(
    spark,
):
    text = generate_text(1, 60)
    long_text = generate_text(2, 150_000)
    expected = [
        (-(2**63), text),
        (None, text),
        (None, text),
        (3, None),
        (4, None),
        (5, long_text),
        (7, "z"),
    ]
    duplicates = [
        (-(2**63), text),
        (2**63 - 1, text + " more"),
        (6, long_text[100:]),
        (7, "a"),
    ]
    docs = with_conflicting_columns(documents(spark, duplicates + expected))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_empty_input_has_no_components(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=80)
