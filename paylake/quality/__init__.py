"""Data-quality reports. They flag issues but never fail a job."""
