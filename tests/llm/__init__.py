"""Tests for the corpus operators. All texts, labels and URLs built here are synthetic."""
