"""Readers for the raw tables and plain text files, and the progress log that lets
long jobs resume."""
