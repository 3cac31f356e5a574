"""Fraud analytics: the parties involved, their networks and detection signals."""
