"""Build a star schema and other reporting tables from the relational model."""
