"""DataFrame-to-DataFrame jobs of the warehouse."""
