"""Readers for the raw exports and the working views built over them."""
