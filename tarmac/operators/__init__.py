"""DataFrame-to-DataFrame operators: flights, code lists, distances, matrices, k-medoids, classification."""
