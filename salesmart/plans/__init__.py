"""Load jobs and report plans built from the operators."""
