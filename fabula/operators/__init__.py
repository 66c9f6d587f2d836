"""operators of fabula."""
