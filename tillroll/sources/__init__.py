"""Readers and writers: landed files, layer tables and databases."""
