"""Analytical reports computed from the star schema or the silver layer."""
