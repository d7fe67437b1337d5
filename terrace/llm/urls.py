"""Classify URLs against a small rule set and a block list of any size, using only DataFrame functions.

The block list's canonical URLs are loaded into a size-bounded blocked Bloom filter. Pages that miss the
filter are classified without a shuffle. Only possible hits are shuffled, for an exact hash join with the
block list that removes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from terrace.llm.common.bloom import MAX_BLOCKS, BlockedBloomFilter
from terrace.llm.common.cluster import materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z_]+|fbclid|gclid|msclkid|ref)(=|\z)"

# Capture groups: host, path and query.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )
        if not self.host or self.host != self.host.lower():
            raise ValueError("a rule needs a host in lower case")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), ASCII-lowercased. Empty if absent."""
    return translate(_extract_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``). Empty if absent."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, fragment, tracking parameters, index page, and
    redundant dots and slashes. The remaining query parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443|:)?\z", "")
    path = regexp_replace(url_path(url), r"/\.?(?=/)", "")
    path = regexp_replace(path, r"/(index\.(html?|php))?\z", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def judge_urls(
    pages_df: DataFrame,
    block_list_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Allow or block each row of ``pages_df`` (``page_id``, ``url``) using the rules and ``block_list_df`` (``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``.
    The longest matching rule takes precedence; ties go to the longer host, then to a block rule. If no
    rule matches, a page is blocked if it is on the block list. A null or hostless URL matches no rule
    and is never listed. Duplicate pages are preserved, and duplicate block list entries are ignored.
    """
    url = col("url").cast("string")
    entries_df = materialize(
        block_list_df.select(canonical_url(url).alias("entry")).dropna().distinct(),
        "block-list",
    )
    bloom = BlockedBloomFilter.build(entries_df, xxhash64("entry"), max_blocks)

    url_cols = (
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    parsed_df = pages_df.select("page_id", *url_cols).withColumn(
        "url_hash", xxhash64("canonical_url")
    )
    candidates_df = bloom.possible_hits(parsed_df, "url_hash")
    joined_df = candidates_df.join(
        entries_df.hint("shuffle_hash"), col("canonical_url") == col("entry"), "left"
    )
    combined_df = joined_df.unionByName(
        bloom.certain_misses(parsed_df, "url_hash"), allowMissingColumns=True
    )

    is_listed = col("entry").isNotNull()
    return combined_df.withColumn("deciding", _first_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        col("deciding.name").alias("rule"),
        coalesce("deciding.verdict", when(is_listed, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "canonical_url",
        is_listed.alias("listed"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _first_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def build_match_expr(rule: UrlRule) -> Column:
        fields = lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        return when(rule.fits(col("host"), col("path")), struct(*fields))

    by_precedence = sorted(
        rules,
        key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK),
    )
    return coalesce(
        *map(build_match_expr, by_precedence),
        lit(None).cast("struct<name: string, verdict: string>"),
    )
