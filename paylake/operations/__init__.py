"""Operational analytics for the payment platform: logs, throughput, retries and outages."""
