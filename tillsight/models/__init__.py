"""Predictive models trained on historical payments."""
