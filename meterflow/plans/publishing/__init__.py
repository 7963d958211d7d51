"""Publishes warehouse tables for external tools to read."""
