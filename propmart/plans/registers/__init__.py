"""Registers of sales, lots, streets, parcels and addresses that retain data the model discards."""
