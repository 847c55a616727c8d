"""Readers for the input tables and the headerless text formats the stages exchange."""

from tarmac.sources.tables import (
    AIRPORT_TABLES,
    FLIGHT_COLUMNS,
    read_table,
)
from tarmac.sources.text import (
    MATRIX_SCHEMA,
    SERIES_SCHEMA,
    TERMS_SCHEMA,
    read_codes_text,
    read_csv_text,
    write_csv_text,
    write_lines,
)

__all__ = [
    "AIRPORT_TABLES",
    "FLIGHT_COLUMNS",
    "MATRIX_SCHEMA",
    "SERIES_SCHEMA",
    "TERMS_SCHEMA",
    "read_codes_text",
    "read_csv_text",
    "read_table",
    "write_csv_text",
    "write_lines",
]
