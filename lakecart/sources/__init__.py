"""Readers for the raw inputs: stored tables, API page captures and live HTTP."""
