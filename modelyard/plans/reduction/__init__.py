"""Dimensionality reduction: PCA, nearest-neighbour graphs and 2D embeddings."""
