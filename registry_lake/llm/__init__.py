"""Operators that prepare text for training language models.

Row-level operators return their input with result columns added, overwriting any input column with
the same name. ``queries`` applies the operators to a directory of corpus tables. Nothing else in
the library depends on this subpackage.
"""
