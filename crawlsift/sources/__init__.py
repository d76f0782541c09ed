"""Readers for archives, folders, SequenceFiles and tables."""
