"""I/O for stored tables, raw text files, scratch storage and versioned tables."""
