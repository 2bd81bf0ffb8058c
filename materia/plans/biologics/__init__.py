"""Licensed biologics and their biosimilars."""
