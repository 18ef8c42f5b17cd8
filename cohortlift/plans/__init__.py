"""End-to-end job plans built from the operators."""
