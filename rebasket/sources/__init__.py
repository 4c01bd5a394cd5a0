"""Readers for the shop's input tables and storage for job outputs."""
