"""Machine learning on the full dataset: classification, PCA, clustering, nearest neighbours and embeddings."""
