"""Readers and writers for input tables, CSV and JSON files, databases, and the tables that jobs maintain."""
