"""Readers and writers for sample files, tables and stores."""
