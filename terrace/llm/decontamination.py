"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Both sides are converted to templates that replace those tokens with typed placeholders. Sliding windows
(n-grams) of the templates are hashed and joined. Matches with the same document-to-item offset form one
alignment, which counts only if it binds the item's slots consistently. All of this uses DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from terrace.llm.common.bloom import BlockedBloomFilter
from terrace.llm.common.cluster import broadcast_if_small, materialize
from terrace.llm.common.documents import join_on_id_and_hash, text_hash, sanitize_text

NAME = "<name>"
NUMBER = "<number>"
UNIT = "<unit>"

# Units of length, mass, volume, time, currency and proportion. UNITS adds the -s plural of each word.
UNIT_WORDS = (
    "millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile "
    "milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre pint gallon "
    "second minute hour day week month year cent dollar euro rupee degree"
).split()
UNIT_SYMBOLS = "mm cm km inch inches foot feet ft mg kg oz lb lbs ml mph $ € £ ¥ usd eur yen % percent °".split()
UNITS = (*UNIT_WORDS, *(word + "s" for word in UNIT_WORDS), *UNIT_SYMBOLS)

# Matches a word, a number with its separators, or a unit symbol. Punctuation and whitespace are ignored.
_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,:/][0-9]++)*+|[\p{Sc}%°]"

# Each indexed window takes about 500 bytes, so this limit keeps the broadcast within 64 MB.
_MAX_BROADCAST_WINDOWS = 128_000


@dataclass(frozen=True)
class Matching:
    """Matching criteria for leak detection.

    A document must match at least ``min_tokens`` of an item's tokens, or all of a shorter item, in windows
    of ``window`` tokens. Each window needs at least ``min_words`` non-placeholder tokens, since numeric
    tables and lists of names all produce similar templates. An item with no such window never matches.
    """

    window: int = 8
    min_tokens: int = 13
    min_words: int = 3
    units: tuple[str, ...] = UNITS


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Return one row for each document and each benchmark item (``item_id``, ``text``) it contains.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``matched_tokens``, ``coverage`` (the fraction of
    the item's tokens matched) and ``changed_slots`` (0 for a verbatim copy). Null texts are treated as empty
    and never match. Documents are keyed by both id and text, so ids may be null or duplicated. Items with
    identical texts are deduplicated, keeping the smallest id.

    The documents are scanned once and never shuffled: a Bloom filter keeps only the windows that are
    likely to be in the benchmark.
    """
    index = materialize(_build_benchmark_index(benchmark, config), "benchmark-windows")
    widths = [width for (width,) in index.select("width").distinct().collect()] or [
        config.window
    ]
    templates = _build_templates(
        docs.select("doc_id", text_hash(), _tokenize()), config
    )
    windows = _hash_windows(templates.withColumn("width", explode(lit(widths))), config)
    bloom_hits = BlockedBloomFilter.build(index, col("window")).possible_hits(
        windows, "window"
    )
    candidates = bloom_hits.select(
        "doc_id",
        "text_hash",
        "window",
        "start",
        _slice_window("tokens").alias("tokens"),
    )
    alignments = _aggregate_alignments(
        candidates.join(broadcast_if_small(index, _MAX_BROADCAST_WINDOWS), "window")
    )
    leaks = (
        alignments.where(_is_consistent(col("bindings")))
        .groupBy("doc_id", "text_hash", "item_id", "item_hash", "item_tokens")
        .agg(
            size(_collect_union("places")).alias("matched_tokens"),
            F.max(size(F.filter("bindings", lambda binding: binding.changed))).alias(
                "changed_slots"
            ),
        )
        .where(col("matched_tokens") >= least("item_tokens", lit(config.min_tokens)))
    )
    coverage = (col("matched_tokens") / col("item_tokens")).alias("coverage")
    return leaks.select(
        "doc_id", "text_hash", "item_id", "matched_tokens", coverage, "changed_slots"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``contaminated``, ``n_items`` and metrics for its highest-coverage leak."""
    leaks_by_doc = find_leaks(docs, benchmark, config).groupBy("doc_id", "text_hash")
    top_leak = F.max(struct("coverage", "item_id", "changed_slots")).alias("fullest")
    leak_stats = materialize(
        leaks_by_doc.agg(count("*").alias("n_items"), top_leak), "leaks"
    )
    doc_keys = docs.select("doc_id", text_hash())
    join_condition = [
        doc_keys.doc_id.eqNullSafe(leak_stats.doc_id),
        doc_keys.text_hash == leak_stats.text_hash,
    ]
    return doc_keys.join(broadcast_if_small(leak_stats), join_condition, "left").select(
        doc_keys.doc_id,
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("fullest.coverage", lit(0.0)).alias("coverage"),
        "fullest.item_id",
        "fullest.changed_slots",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark item, preserving all columns."""
    contaminated_keys = (
        find_leaks(docs, benchmark, config).select("doc_id", "text_hash").distinct()
    )
    return join_on_id_and_hash(
        docs, materialize(contaminated_keys, "leaks"), "left_anti"
    )


def _tokenize() -> Column:
    # ß uppercases to SS and lowercasing does not restore it, so normalize it to ss.
    text = replace(sanitize_text(), lit("ß"), lit("ss"))
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0).alias("tokens")


def _build_templates(texts: DataFrame, config: Matching) -> DataFrame:
    """Return two rows per text, with one ``template`` for each ``view``.

    Both views mask numbers and units. View 0 keeps names, so it is case-insensitive. View 1 also masks
    every capitalized word as a name.
    """

    def mask_quantity(word: Column) -> Column:
        return (
            when((word >= "0") & (word < ":"), NUMBER)
            .when(word.isin(*config.units), UNIT)
            .otherwise(word)
        )

    def mask_name(token: Column, word: Column) -> Column:
        is_name = (
            (token != word) & ~word.isin(NUMBER, UNIT) & token.rlike(r"^\p{Lu}.*\p{Ll}")
        )
        return when(is_name, NAME).otherwise(word)

    masked = texts.withColumn(
        "folded",
        transform(transform("tokens", lambda token: lower(token)), mask_quantity),
    )
    views = array("folded", zip_with("tokens", "folded", mask_name))
    return masked.select(*texts.columns, posexplode(views).alias("view", "template"))


def _hash_windows(templates: DataFrame, config: Matching) -> DataFrame:
    """Explode templates into sliding windows of ``width`` tokens, each with its ``start`` and ``window`` hash."""
    start = col("start")
    width = col("width")
    last_start = size("template") - col("width")
    windows = templates.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    tokens = [
        when(width > offset, get("template", start + offset))
        for offset in range(config.window)
    ]
    return windows.withColumn("window", xxhash64("view", *tokens))


def _slice_window(column: str) -> Column:
    return F.slice(column, col("start") + 1, col("width"))


def _normalize_slot_value(token: Column) -> Column:
    """Hash a token into a slot value, ignoring case and a plural -s."""
    return xxhash64(regexp_replace(lower(token), "s$", ""))


def _build_benchmark_index(benchmark: DataFrame, config: Matching) -> DataFrame:
    """Index the items' windows. ``slots`` holds a variable and value per placeholder, and null per literal word."""

    def build_slot(template_token: Column, position: Column) -> Column:
        value = _normalize_slot_value(get("tokens", position))
        # Numbers are often equal by coincidence, so they share a variable only if the next token also matches.
        variable = xxhash64(
            value,
            when(
                template_token == NUMBER,
                _normalize_slot_value(get("tokens", position + 1)),
            ),
        )
        fields = (
            (template_token == NAME).alias("is_name"),
            variable.alias("variable"),
            value.alias("value"),
        )
        return when(template_token.isin(NAME, NUMBER, UNIT), struct(*fields))

    items = (
        benchmark.select("item_id", _tokenize())
        .groupBy("tokens")
        .agg(F.min("item_id").alias("item_id"))
    )
    templates = _build_templates(items, config).withColumns(
        {
            "item_hash": xxhash64("tokens"),
            "width": least(size("tokens"), lit(config.window)),
            "slots": transform("template", build_slot),
        }
    )
    windows = _hash_windows(templates, config).select(
        "window",
        "width",
        "item_id",
        "item_hash",
        "view",
        size("tokens").alias("item_tokens"),
        col("start").alias("item_start"),
        _slice_window("slots").alias("slots"),
    )
    return windows.where(
        col("width") - size(array_compact("slots")) >= config.min_words
    )


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Aggregate matched windows per item-document alignment. Group size is bounded by the item's window count."""

    def bind_slot(slot: Column, token: Column) -> Column:
        fields = {
            "is_name": slot.is_name,
            "variable": slot.variable,
            "value": _normalize_slot_value(token),
        }
        fields["changed"] = fields["value"] != slot.value
        return when(
            slot.isNotNull(),
            struct(*(field.alias(name) for name, field in fields.items())),
        )

    with_bindings = matches.withColumns(
        {
            "shift": col("start") - col("item_start"),
            "places": sequence("item_start", col("item_start") + col("width") - 1),
            "bindings": array_compact(zip_with("slots", "tokens", bind_slot)),
        }
    )
    alignments = with_bindings.groupBy(
        "doc_id", "text_hash", "item_id", "item_hash", "item_tokens", "view", "shift"
    )
    return alignments.agg(
        _collect_union("places").alias("places"),
        _collect_union("bindings").alias("bindings"),
    )


def _is_consistent(bindings: Column) -> Column:
    """Check that each variable is bound to one value and that distinct names are bound to distinct values."""
    name_bindings = F.filter(bindings, lambda binding: binding.is_name)
    return _all_distinct(bindings.getField("variable")) & _all_distinct(
        name_bindings.getField("value")
    )


def _all_distinct(values: Column) -> Column:
    return size(array_distinct(values)) == size(values)


def _collect_union(column: str) -> Column:
    return array_distinct(flatten(collect_set(column)))
