"""Advertising and offer campaigns."""
