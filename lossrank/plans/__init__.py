"""Whole jobs built from the operators: each takes a table folder and returns a DataFrame."""
