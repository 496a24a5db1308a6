"""Publishing enriched requests."""
