import pytest
from pyspark.sql.functions import col, xxhash64

from terrace.llm import UrlRule, canonical_url, judge_urls
from terrace.llm.common.bloom import BlockedBloomFilter
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, make_df, get_physical_plan, values

RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "example.org", "/fr/"),
]


def make_pages_df(spark, urls):
    return make_df(spark, "page_id BIGINT, url STRING", list(enumerate(urls)))


def make_numbered_pages_df(spark, step):
    return spark.range(0, 6_000, step).selectExpr(
        "id AS page_id", "'https://example.com/' || id AS url"
    )


def test_equivalent_urls_have_same_canonical_url(spark):
    equivalent_urls = [
        "https://example.com/a/B?x=1&y=2",
        "HTTP://user@WWW.Example.com.:80//a/./B/?y=2&utm_source=feed&x=1#top",
        "https://example.com:443/a/B/index.html?ref=z&x=1&&y=2",
    ]
    other_urls = [
        "https://example.com:8080/",
        "https://m.example.com/a?reference=1",
        "no host",
        "https:///a",
        None,
    ]
    canonical_df = make_pages_df(spark, equivalent_urls + other_urls).select(
        canonical_url(col("url")).alias("url")
    )
    expected = [
        *[None] * 3,
        *["example.com/a/B?x=1&y=2"] * 3,
        "example.com:8080",
        "m.example.com/a?reference=1",
    ]
    assert values(canonical_df, "url") == expected


def test_applies_longest_matching_rule_then_falls_back_to_block_list(spark):
    cases = {
        "http://A.Example.NET/en/1?q=/x": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net#/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://example.org/fr/listed": (
            "example.org",
            "/fr/listed",
            "example.org/fr/",
            "allow",
        ),
        "https://www.example.org/listed/#top": (
            "www.example.org",
            "/listed/",
            None,
            "block",
        ),
        "x://É.org/a://b": ("É.org", "/a://b", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    block_list_df = make_pages_df(
        spark,
        ["http://example.org/listed", "http://example.org/fr/listed", None, ""] * 2,
    )
    verdicts_df = judge_urls(
        with_conflicting_columns(make_pages_df(spark, [*cases] * 2)),
        block_list_df,
        RULES,
    )
    assert_rows_equal(
        verdicts_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )
    assert not any(
        operator in get_physical_plan(verdicts_df)
        for operator in ("Python", "Arrow", "Cartesian")
    )


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    verdicts_df = judge_urls(
        make_numbered_pages_df(spark, 1),
        make_numbered_pages_df(spark, 3),
        max_blocks=16,
    )
    assert verdicts_df.count() == 6_000
    assert values(verdicts_df.where("verdict = 'block'"), "page_id") == list(
        range(0, 6_000, 3)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000).withColumn("hash", xxhash64("id"))
    bloom = BlockedBloomFilter.build(df.where("id < 100000"), col("hash"))
    hits_df = bloom.possible_hits(df, "hash")
    [(true_positives, false_positives)] = hits_df.selectExpr(
        "count_if(id < 1e5)", "count_if(id >= 1e5)"
    ).collect()
    assert true_positives == 100_000 and false_positives < 300
    assert bloom.certain_misses(df, "hash").count() == 300_000 - false_positives


def test_handles_empty_inputs_and_very_long_url(spark):
    long_url_df = make_pages_df(spark, ["http://example.com/" + "a/" * 200_000])
    assert judge_urls(make_pages_df(spark, []), long_url_df).isEmpty()
    assert values(judge_urls(long_url_df, make_pages_df(spark, [])), "verdict") == [
        "allow"
    ]
    assert values(judge_urls(long_url_df, long_url_df), "verdict") == ["block"]


@pytest.mark.parametrize(
    "arguments", [("deny", "net"), ("block", ""), ("block", "NET")]
)
def test_rejects_malformed_rule(arguments):
    with pytest.raises(ValueError, match="verdict|host"):
        UrlRule(*arguments)
