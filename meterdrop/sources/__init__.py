"""Readers for the drop's tables and files."""
