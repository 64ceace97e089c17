"""Top-k search over vectors and shared raters without enumerating all pairs."""
