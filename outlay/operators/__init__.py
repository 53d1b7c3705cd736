"""DataFrame transformations. None of them writes outside the checkpoint directory."""
