"""Statistical models of the register. Like the analyses, each takes a `Register` and returns a DataFrame."""
