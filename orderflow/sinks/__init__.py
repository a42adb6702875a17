"""Output writers: replay-safe file tables, JDBC upserts, search-index creates
and topic publishing."""
