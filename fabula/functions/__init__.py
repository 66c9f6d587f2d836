"""functions of fabula."""
