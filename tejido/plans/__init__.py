"""DataFrame plans: catalog, fixed-width and sales work as built-in expressions."""
