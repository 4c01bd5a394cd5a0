"""Fitting, validating and explaining reorder models with MLlib."""
