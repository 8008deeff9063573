"""Skew-tolerant DataFrame operators that distribute hot keys across the cluster."""
