"""End-to-end jobs that chain the operators: analysis, views and refresh."""
