"""Readers and writers: landed tables, sensor log files and archives, weather, CSV."""
