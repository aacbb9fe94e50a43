"""I/O for reading the raw tables and writing results."""
