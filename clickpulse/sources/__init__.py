"""Readers for the landing tables and strict parsers for the raw text feeds."""
