"""sources of fabula."""
