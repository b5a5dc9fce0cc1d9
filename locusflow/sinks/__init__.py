"""Writers for stored tables, TSV exports and reports. They never overwrite or delete files."""
