"""DataFrame-to-DataFrame operators of the balance model."""
