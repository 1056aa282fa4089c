"""Spark jobs that turn folders of small JSON documents into tables and reports."""

__version__ = "0.1.0"
