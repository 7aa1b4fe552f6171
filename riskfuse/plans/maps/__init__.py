"""Map nodes and their tags."""
