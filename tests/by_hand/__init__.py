"""Slow, row-by-row reference implementations of jobs not expressible in SQL. They share no code with the library."""
