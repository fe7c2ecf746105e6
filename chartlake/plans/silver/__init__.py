"""Jobs that build, merge and repair Silver tables."""
