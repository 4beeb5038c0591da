"""Readers and writers: export tables, manifest text files, catalog JSON, image stores, model tables."""
