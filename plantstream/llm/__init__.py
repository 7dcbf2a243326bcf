"""Operators that turn a crawl into training data: filters, duplicates, extraction, mixing and packing."""
