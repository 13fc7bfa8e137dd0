"""Exact statistics of the property market, computed from the relational model."""
