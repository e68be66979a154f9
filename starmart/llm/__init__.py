"""Preparing a text corpus for language-model training: cleaning, deduplication, scans and packing."""
