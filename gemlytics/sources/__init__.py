"""Readers for bounded tables and unbounded streams."""
