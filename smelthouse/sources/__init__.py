"""Readers for source system data."""
