"""I/O for files, tables, scratch storage and mutable tables."""
