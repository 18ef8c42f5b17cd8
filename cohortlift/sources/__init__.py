"""Named inputs with declared schemas, and the sinks that publish results."""

from cohortlift.sources.schemas import SCHEMAS, TABLE_NAMES
from cohortlift.sources.readers import Sources, load_sources, read_table, source_summary

__all__ = ["SCHEMAS", "TABLE_NAMES", "Sources", "load_sources", "read_table", "source_summary"]
