"""DataFrame transformations: business rules and their underlying algorithms."""
