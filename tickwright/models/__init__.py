"""Models trained on ticks and bars."""
