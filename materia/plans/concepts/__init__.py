"""Drug concepts: ingredients, prescribable products and their pack codes."""
