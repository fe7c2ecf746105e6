"""Jobs that validate and profile the feeds."""
