"""Readers for the raw tables, plain-text files and event tables."""
