"""Readers: the rental tables, the feed's captured responses and JDBC slices."""
