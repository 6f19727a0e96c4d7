"""Readers for raw input data and writers for job output."""
