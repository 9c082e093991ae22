"""Shared storage utilities: atomic directory publishing, scratch space and checkpoints."""
