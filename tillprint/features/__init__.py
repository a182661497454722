"""Point-in-time customer features, purchase labels and model preprocessing."""
