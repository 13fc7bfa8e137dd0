"""Run each table operator on its own to inspect a single pipeline step in isolation."""
