"""Product, operations and experiment reports built from staged events and sessions."""
