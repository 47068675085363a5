"""Column expressions shared by the operators: surrogate keys, calendar parts, ratios."""
