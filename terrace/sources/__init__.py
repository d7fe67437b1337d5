"""Readers for tables, views, CSV and JSON landing files, and replays of historical data."""
