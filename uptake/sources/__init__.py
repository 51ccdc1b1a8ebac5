"""Readers with declared schemas, validated intake and writers."""
