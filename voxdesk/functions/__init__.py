"""Column -> Column rules: scores, categories, text normalisation."""
