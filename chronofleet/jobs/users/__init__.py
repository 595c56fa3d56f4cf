"""Jobs that process the user files."""
