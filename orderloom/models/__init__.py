"""Models trained on historical orders and applied to later ones."""
