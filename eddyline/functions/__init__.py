"""Column expressions, and the NumPy kernels that run inside tasks."""
