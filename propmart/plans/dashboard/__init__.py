"""Reporting tables for the dashboard pages."""
