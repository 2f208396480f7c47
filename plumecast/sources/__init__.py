"""Readers for input tables and raw formats, and writers for job output."""
