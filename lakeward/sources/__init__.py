"""Readers for delivered data: extract records, hand-made CSV files and the file manifest."""
