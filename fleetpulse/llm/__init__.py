"""Text operators for preparing language-model training data: extraction, deduplication, filtering, encoding."""
