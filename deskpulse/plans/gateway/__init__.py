"""Processing of the request log shared by all gateway routes."""
