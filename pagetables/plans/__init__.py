"""Whole flows: pages to raw records, raw records to stored tables, files to tables."""
