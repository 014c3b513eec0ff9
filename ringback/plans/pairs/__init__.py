"""Analyses grouped by exact pair of phone numbers.

A *call* is a distinct row of the call table with both numbers and a valid timestamp. A pair is
*reciprocal* if it has at least one call in each direction. A *repeat* is a reciprocal pair's call
whose gap from the pair's previous call, in either direction, is strictly less than the interval.
"""
