"""streaming of fabula."""
