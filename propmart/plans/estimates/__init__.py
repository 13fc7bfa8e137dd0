"""Approximate aggregates from fixed-size sketches, for when exact results aren't worth a shuffle."""
