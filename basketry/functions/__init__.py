"""functions of the basketry package."""
