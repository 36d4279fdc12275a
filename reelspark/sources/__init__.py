"""Readers and writers: typed tables, raw text drops and table snapshots."""
