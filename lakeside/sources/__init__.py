"""Readers for the lake's tables and file formats."""
