"""Keyed operators over member tables and command logs."""
