"""PII detection using strict regex patterns and a character-level BiLSTM-CRF."""
