"""Column expressions: text preparation, field cleaning and report text."""
