"""Incremental loads that apply CRM deliveries to stored tables without a full reload.

Each change is a single atomic write, and applying a delivery is idempotent. To recover from an
interruption, rerun the job.
"""
