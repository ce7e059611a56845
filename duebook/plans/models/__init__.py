"""Predictive models trained on historical settlements."""
