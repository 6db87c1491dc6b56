"""Policy expiry, renewal matching and renewal rate trends."""
