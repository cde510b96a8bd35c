"""Readers and writers of log records, documents and result tables."""
