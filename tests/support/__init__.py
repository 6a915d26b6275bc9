"""Helpers for building small tables and comparing results."""
