"""Jobs that fit a model and apply it."""
