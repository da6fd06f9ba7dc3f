"""DataFrame-to-DataFrame operators over the collector logs."""
