"""Readers: stored tables, landed CSV objects, CSV folders and packed records."""
