"""Column expressions for tokenization, stemming, number parsing and time formatting."""
