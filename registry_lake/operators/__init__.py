"""Generic DataFrame transformations that are independent of the company registry."""
