"""Tokenize texts, maintain token counts, and store token ids in searchable shards."""
