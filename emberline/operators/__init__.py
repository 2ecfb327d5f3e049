"""DataFrame operators. Fitted state is stored in small immutable objects with `fit` and `transform` methods."""
