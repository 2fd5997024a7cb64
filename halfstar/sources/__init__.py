"""Readers and writers for tables, archives, text files and stored models."""
