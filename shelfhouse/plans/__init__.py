"""DataFrame transformations that define the catalogue's tables and reports."""
