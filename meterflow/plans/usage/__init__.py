"""Reports, estimates and models of metered energy usage."""
