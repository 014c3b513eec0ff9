"""Approximate queries using sketches and samples whose size does not grow with the call table."""
