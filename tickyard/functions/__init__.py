"""Column-level helpers: JSON codec, UTC time parts and symbol text."""
