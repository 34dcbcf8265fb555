"""I/O for raw tables, JSON Lines, CSV, named tables and shared scratch storage."""
