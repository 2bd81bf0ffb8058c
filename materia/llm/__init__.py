"""Text preprocessing for language-model training: cleaning, deduplication and tokenisation.

Nothing else in the library imports this package.
"""
