"""DataFrame-to-DataFrame operators over the panel."""
