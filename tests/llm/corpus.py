"""Helpers for generating synthetic text and document DataFrames."""

import itertools
import random

from pyspark.sql.functions import lit

from tests.support import make_df

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vä wé zo".split()
VOCABULARY = [
    "".join(parts)
    for size in (2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=size)
]
_FREQUENCIES = list(
    itertools.accumulate(1 / rank for rank in range(5, len(VOCABULARY) + 5))
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row size score threshold tokens text_hash window slice draw copies block digest component_id rows".split()


def generate_text(seed, num_words):
    """Generate random text with Zipf-like word frequencies, as in natural language."""
    return " ".join(
        random.Random(seed).choices(VOCABULARY, cum_weights=_FREQUENCIES, k=num_words)
    )


def documents(spark, rows):
    """Build a DataFrame from texts (assigned IDs from 0) or tuples of leading column values."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(
        spark, SCHEMA, [(*row, *(None, None, "en", "web")[len(row) :]) for row in rows]
    ).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))
