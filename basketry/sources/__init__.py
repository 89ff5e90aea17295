"""sources of the basketry package."""
