"""Writers for human-readable output."""
