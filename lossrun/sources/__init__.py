"""I/O for input tables, file formats, scratch storage and the warehouse."""
