"""Column expressions: list lookups, totals, the commission split, clocks, keys and labels."""
