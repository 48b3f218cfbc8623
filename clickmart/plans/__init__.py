"""Warehouse models, checks and reports as DataFrame functions."""
