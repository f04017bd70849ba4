"""Data-quality reports for database-style constraints: keys, types, dates and delete rules."""
