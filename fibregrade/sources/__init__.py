"""Readers for warehouse tables and feeds, and writers for published results."""
