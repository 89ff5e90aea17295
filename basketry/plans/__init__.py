"""plans of the basketry package."""
