"""Business reports and dashboard datasets. "Failed" means any status but APPROVED."""
