"""operators of the basketry package."""
