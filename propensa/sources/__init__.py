"""Sources and sinks: the seven named inputs, SQL over them, and CSV hand-offs."""

from propensa.sources.catalog import (
    SourceError,
    load_sources,
    open_location,
    source_locations,
    source_row_counts,
)
from propensa.sources.text import read_csv, write_csv

__all__ = [
    "SourceError",
    "load_sources",
    "open_location",
    "read_csv",
    "source_locations",
    "source_row_counts",
    "write_csv",
]
