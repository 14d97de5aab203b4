"""Readers and writers.  Every table is read with an explicit schema."""

from quarry.sources.tables import read_table, table_path
from quarry.sources.text import read_lines
from quarry.sources.samples import read_samples
from quarry.sources.images import read_images

__all__ = ["read_table", "table_path", "read_lines",
           "read_samples", "read_images"]
