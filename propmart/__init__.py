"""A PySpark warehouse for property-sale records.

Loads a flat sales file of string columns into a validated relational model, then builds a star
schema and the tables for a dashboard and a set of market analyses.
"""

__version__ = "0.1.0"
