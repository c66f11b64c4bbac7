"""Models trained on the sales history."""
