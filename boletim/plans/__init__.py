"""Report plans: the user-facing reports built from the operators."""
