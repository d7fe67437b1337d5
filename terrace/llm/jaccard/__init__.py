"""Exact Jaccard similarity self-join of documents on word shingles, using adaptive prefix filtering."""
