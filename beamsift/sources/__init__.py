"""Readers, writers and storage for intermediate data."""
