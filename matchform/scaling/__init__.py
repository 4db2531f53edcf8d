"""Utilities for distributing work across the cluster when data is heavily skewed."""
