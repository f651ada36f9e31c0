"""Operators for preparing text corpora: classifying, deduplicating, decontaminating and encoding documents."""
