"""Jobs that build Gold and report on risk tiers."""
