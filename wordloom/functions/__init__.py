"""Column expressions: tokenizer profiles and text normalisation."""
