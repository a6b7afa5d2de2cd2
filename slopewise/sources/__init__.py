"""Readers for input tables and survey files, and storage for results."""
