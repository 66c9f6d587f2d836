"""plans of fabula."""
