"""Market basket analysis at the order and customer level."""
