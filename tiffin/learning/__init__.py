"""Models trained on order and delivery history."""
