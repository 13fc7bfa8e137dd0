"""Ingest delivered files into the relational model and export it to an external database."""
