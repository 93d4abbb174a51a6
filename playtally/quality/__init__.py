"""Data quality tests and monitors. Tests return violations, so an empty result is a pass."""
