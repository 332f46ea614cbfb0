"""Operators that turn a crawl into training data: filters, scans, deduplication, mixing, packing and search."""
