"""streaming of the basketry package."""
