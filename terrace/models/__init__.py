"""Lightweight models trained on trips. Spark aggregates the trips into bounded summaries and handles scoring."""
