"""Writers: refined tables, keyed merges, search-index bulk files and landing appends."""
