"""Column expressions: odds and staking math, row rules, timestamp text."""
