"""Inputs and outputs: source tables, result files, saved pages and the table store."""
