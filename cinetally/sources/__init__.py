"""Readers with declared schemas for the raw tables and the original text formats."""
