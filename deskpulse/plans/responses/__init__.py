"""Jobs that process logged responses from hosted models."""
