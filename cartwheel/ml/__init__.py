"""Customer-segment models: feature matrix, classifiers, model search and clustering."""
