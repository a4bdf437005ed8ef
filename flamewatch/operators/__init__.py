"""DataFrame transformations and the models they fit."""
