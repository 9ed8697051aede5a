"""DataFrame-to-DataFrame operators: cleaning, clustering, classification,
evaluation and graph preparation."""
