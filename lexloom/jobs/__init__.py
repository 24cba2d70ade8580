"""Entry points for end-to-end jobs that read input and persist output in a single call."""
