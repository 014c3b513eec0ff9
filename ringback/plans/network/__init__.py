"""Call graph analyses, ignoring call time and frequency.

Two numbers are *linked* if each has called the other. The placeholder number is excluded because it
would connect unrelated subscribers.
"""
