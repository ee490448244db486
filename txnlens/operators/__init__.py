"""DataFrame operators: cleaning, features, quality checks, reports, views and merges."""
