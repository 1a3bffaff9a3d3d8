"""Preparation of language-model training text: filters, de-duplication, extraction, packing and storage."""
