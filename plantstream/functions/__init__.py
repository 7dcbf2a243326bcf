"""Column-expression building blocks: JSON field extraction, clocks, rules, topics."""
