"""Jobs that process support tickets from the API (lenient validation) and the portal (strict validation)."""
