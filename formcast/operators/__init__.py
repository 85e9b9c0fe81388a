"""Generic DataFrame transformations with no basketball-specific logic."""
