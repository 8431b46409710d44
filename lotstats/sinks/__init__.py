"""Writing the daily tables: per-date partition commits and keyed upserts."""
