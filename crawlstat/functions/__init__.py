"""Column-level helpers: typed JSON access, lenses, text and vitals rules."""
