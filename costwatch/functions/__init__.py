"""Column-level helpers: exact money, identifier text and dates."""
