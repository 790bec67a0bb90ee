"""DataFrame-to-DataFrame operators over the archive and the state tables."""
