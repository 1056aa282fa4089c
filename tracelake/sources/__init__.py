"""Readers and writers for raw files, JSON documents, staging data, tables and REST services."""
