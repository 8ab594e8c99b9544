"""Continuous jobs over extract lines that keep arriving."""
