"""DataFrame operators and MLlib pipeline stages."""
