"""Column expressions for tokenization, stemming, markup, term positions and display text."""
