"""Generic DataFrame transformations that work on any table."""
