"""Training-text preparation: counting, cleaning, deduplicating and packing documents for language models."""
