"""DataFrame transformations that define each table and report. Publishing is handled elsewhere."""
