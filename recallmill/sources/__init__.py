"""I/O for input tables, pages, the live API, CSV, JSON and published outputs."""
