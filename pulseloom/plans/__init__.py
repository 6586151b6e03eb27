"""Physical plan helpers for splitting hot keys and avoiding recomputation."""
