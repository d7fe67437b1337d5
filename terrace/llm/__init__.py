"""Operators that prepare a corpus of documents for training language models.

Input tables need ``doc_id`` and ``text`` columns; some operators also read ``lang`` and ``source``. Nothing
else in the library depends on this subpackage.
"""

from terrace.llm.chat import ChatTemplate, format_chats
from terrace.llm.common.words import word_count
from terrace.llm.decontamination import (
    Matching,
    decontaminate,
    find_leaks,
    flag_contamination,
)
from terrace.llm.fingerprints import IMatch, likeness
from terrace.llm.jaccard.join import drop_near_duplicates, jaccard_join
from terrace.llm.mixing.sources import cycling_weights, mix_sources, plan_mix
from terrace.llm.pii.detector import PiiDetector
from terrace.llm.pii.examples import weak_examples
from terrace.llm.tokens.counts import TokenRollup
from terrace.llm.tokens.shards import TokenShards
from terrace.llm.tokens.tokenizer import SharedTokenizer
from terrace.llm.toxicity.classifier import ToxicityClassifier
from terrace.llm.urls import UrlRule, canonical_url, judge_urls

__all__ = [
    "ChatTemplate",
    "IMatch",
    "Matching",
    "PiiDetector",
    "SharedTokenizer",
    "TokenRollup",
    "TokenShards",
    "ToxicityClassifier",
    "UrlRule",
    "canonical_url",
    "cycling_weights",
    "decontaminate",
    "drop_near_duplicates",
    "find_leaks",
    "flag_contamination",
    "format_chats",
    "jaccard_join",
    "judge_urls",
    "likeness",
    "mix_sources",
    "plan_mix",
    "weak_examples",
    "word_count",
]
