"""Reports on the feeds, model and marts, implemented as DataFrame transformations."""
