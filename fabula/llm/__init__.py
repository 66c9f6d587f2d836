"""Preparing text for language-model training: filters, duplicates, personal data, mixing, packing."""
