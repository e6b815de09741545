"""Generic DataFrame transformations."""
