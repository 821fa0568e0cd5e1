"""Readers, parsers and writers of membership tables."""
