"""The nine warehouse models: staging, two intermediate models and six marts."""
