"""The study's jobs, composed from the operators over stored tables."""
