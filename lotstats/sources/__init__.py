"""Reading the lot's tables."""

from lotstats.sources.tables import (SCHEMAS, Sources, conform, load_sources, read_table,
                                     scan_with_rejects)

__all__ = ["SCHEMAS", "Sources", "conform", "load_sources", "read_table", "scan_with_rejects"]
