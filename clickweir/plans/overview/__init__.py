"""Reports that combine several event sources."""
