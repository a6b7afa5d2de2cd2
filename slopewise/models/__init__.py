"""Training, tuning, storing and applying susceptibility models."""
