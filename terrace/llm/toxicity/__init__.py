"""Toxicity scoring with a convolutional text classifier and per-language thresholds."""
