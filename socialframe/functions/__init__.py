"""Column expressions: parsing, time arithmetic, text rendering and seeded draws."""
