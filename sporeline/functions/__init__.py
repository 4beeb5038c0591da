"""Column expressions and small per-value kernels used by the operators."""
