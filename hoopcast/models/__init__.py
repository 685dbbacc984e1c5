"""Win probability models: configuration, MLlib training, cross-validation and persistence."""
