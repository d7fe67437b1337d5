from terrace.llm import (
    Matching,
    decontaminate,
    decontamination,
    find_leaks,
    flag_contamination,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, get_physical_plan, values

# Template for a synthetic benchmark question.
QUESTION = (
    "{a} walks {x} {unit} to the market with {b} and buys {y} apples there, and then {c} gives half of "
    "those {z} apples to {d} before walking all the {unit} back home again"
)
ORIGINAL = {
    "a": "Alice",
    "b": "Bob",
    "c": "Alice",
    "d": "Bob",
    "x": 6,
    "y": 6,
    "z": 6,
    "unit": "miles",
}
BENCHMARK_ITEM = QUESTION.format(**ORIGINAL)


def benchmark(spark, *texts):
    return make_df(spark, "item_id BIGINT, text STRING", list(enumerate(texts)))


def embed_in_prose(passage, padding_words=40):
    return (
        f"{generate_text(1, padding_words)} {passage} {generate_text(2, padding_words)}"
    )


def make_variant_document(**overrides):
    return embed_in_prose(QUESTION.format(**{**ORIGINAL, **overrides}))


def test_finds_copies_regardless_of_case_and_spacing_and_ignores_clean_texts(spark):
    copies = [
        BENCHMARK_ITEM,
        embed_in_prose(BENCHMARK_ITEM.upper()),
        embed_in_prose(BENCHMARK_ITEM.title()),
        embed_in_prose(BENCHMARK_ITEM.replace(" ", "!!\n ")),
    ]
    leaks_df = find_leaks(
        documents(spark, [*copies, *(generate_text(seed, 300) for seed in range(50))]),
        benchmark(spark, BENCHMARK_ITEM),
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "coverage", "changed_slots"),
        [(doc_id, 1.0, 0) for doc_id in range(4)],
    )


def test_question_variant_matches_only_with_consistent_substitutions(spark):
    substitutions = {
        "a": "Chen",
        "c": "Chen",
        "b": "Dana",
        "d": "Dana",
        "x": "1,500",
        "y": 8,
        "z": 8,
        "unit": "meters",
    }
    inconsistent = [{"c": "Dana", "d": "Chen"}, {"b": "Chen", "d": "Chen"}, {"z": 9}]
    docs = documents(
        spark,
        [
            make_variant_document(**substitutions),
            *(
                make_variant_document(**{**substitutions, **override})
                for override in inconsistent
            ),
        ],
    )
    leaks_df = find_leaks(docs, benchmark(spark, BENCHMARK_ITEM))
    assert_rows_equal(
        leaks_df.select("doc_id", "coverage", "changed_slots"), [(0, 1.0, 5)]
    )


def test_match_requires_thirteen_tokens_or_entire_short_item(spark):
    long_item_words = generate_text(3, 40).split()
    short_item = "what is the capital of nowhere"
    docs = documents(
        spark,
        [
            " ".join(long_item_words[5:18]),
            " ".join(long_item_words[5:17]),
            embed_in_prose(short_item),
            embed_in_prose(short_item[5:]),
        ],
    )
    assert_rows_equal(
        find_leaks(
            docs, benchmark(spark, " ".join(long_item_words), short_item)
        ).select("doc_id", "item_id"),
        [(0, 0), (2, 1)],
    )


def test_numeric_sequences_do_not_match(spark):
    numeric_text = " ".join(f"{number} kg" for number in range(20))
    assert find_leaks(
        documents(spark, [numeric_text.replace("1", "7")]),
        benchmark(spark, numeric_text),
    ).isEmpty()


def test_edge_case_rows_are_flagged_independently_by_text(spark):
    clean = [(1, None), (2, ""), (3, "fine"), (None, "fine"), (4, "fine"), (4, "fine")]
    contaminated = [
        (3, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (5, BENCHMARK_ITEM),
        (5, BENCHMARK_ITEM),
        (6, embed_in_prose(BENCHMARK_ITEM, 100_000)),
    ]
    docs = with_conflicting_columns(documents(spark, clean + contaminated))
    benchmark_df = benchmark(spark, None, "", BENCHMARK_ITEM, BENCHMARK_ITEM)
    decontaminated_df = decontaminate(docs, benchmark_df)
    assert decontaminated_df.columns == docs.columns
    assert_rows_equal(decontaminated_df.select("doc_id", "text"), clean)
    expected = [(doc_id, False, 0, None) for doc_id, _ in clean] + [
        (doc_id, True, 1, 2) for doc_id, _ in contaminated
    ]
    assert_rows_equal(
        flag_contamination(docs, benchmark_df).select(
            "doc_id", "contaminated", "n_items", "item_id"
        ),
        expected,
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert decontaminate(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEM)
    ).isEmpty()
    assert (
        decontaminate(documents(spark, [BENCHMARK_ITEM]), benchmark(spark)).count() == 1
    )


def test_non_broadcast_join_finds_leaks_without_python_udfs(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_WINDOWS", 0)
    leaks_df = find_leaks(
        documents(spark, ["fine", make_variant_document(x=7)]),
        benchmark(spark, BENCHMARK_ITEM),
        Matching(window=6),
    )
    assert values(leaks_df, "doc_id") == [1]
    assert not any(
        keyword in get_physical_plan(leaks_df)
        for keyword in ("Python", "Arrow", "Cartesian")
    )
