"""Data quality checks to run before training: input table audits and feature matrix statistics."""
