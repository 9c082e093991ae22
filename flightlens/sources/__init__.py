"""Readers for raw flight files, saved results and the stored tables."""
