"""Column expressions and the small per-page HTML helper."""
