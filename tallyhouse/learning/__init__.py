"""Models trained on the rental history: late-return prediction and film recommendations."""
