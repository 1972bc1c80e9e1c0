"""Machine learning models trained on the corpus and enrollment data."""
