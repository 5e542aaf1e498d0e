"""Fitted models and the numerical kernels that each task applies to a tile of vectors."""
