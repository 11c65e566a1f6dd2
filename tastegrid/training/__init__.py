"""Factor model training and model selection."""
