"""Column functions over vectors: built-in expressions and Arrow-batched kernels."""
