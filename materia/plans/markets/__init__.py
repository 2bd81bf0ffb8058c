"""Market protection, competition and company analytics built on the drug tables."""
