"""Preparation of training text: filtering, deduplication, mixing and token files for document tables."""
