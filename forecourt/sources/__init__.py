"""Inputs: the sales feed tables and raw CSV export lines."""

from forecourt.sources.tables import (
    CSV_LINES_SCHEMA, DIAL_CODES_SCHEMA, FEED_COLUMNS, FEED_SCHEMA, RECORD_COLUMNS,
    REMOVALS_SCHEMA, read_csv_lines, read_dial_codes, read_feed, read_removals, read_typed)

__all__ = [
    "CSV_LINES_SCHEMA", "DIAL_CODES_SCHEMA", "FEED_COLUMNS", "FEED_SCHEMA", "RECORD_COLUMNS",
    "REMOVALS_SCHEMA", "read_csv_lines", "read_dial_codes", "read_feed", "read_removals",
    "read_typed",
]
