"""Derived game values, recomputed from events instead of trusting client-reported values."""
