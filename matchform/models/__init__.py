"""Ratings and learned models."""
