"""Readers and writers: input tables, the image folder, sidecars, saved query results."""
