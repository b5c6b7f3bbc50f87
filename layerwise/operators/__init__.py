"""Reusable DataFrame operators: key checks, version validity, cleansing, sketches, graphs."""
