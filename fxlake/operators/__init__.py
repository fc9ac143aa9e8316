"""DataFrame-to-DataFrame operators, free of side effects."""
