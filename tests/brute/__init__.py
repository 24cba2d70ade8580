"""Brute-force, single-machine reference implementations of the plans. They share no code with the library."""
