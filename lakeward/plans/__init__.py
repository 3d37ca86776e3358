"""The sales warehouse assembled from the operators: staging, bronze, silver, gold and reports."""
