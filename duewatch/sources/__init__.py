"""Readers and writers for text exports, warehouse tables, databases and stored results."""
