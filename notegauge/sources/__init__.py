"""Table I/O: schema definitions, table folders and scratch storage."""
