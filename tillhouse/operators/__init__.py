"""Generic DataFrame transformations that apply to any table."""
