"""Models trained on cleaned payment data."""
