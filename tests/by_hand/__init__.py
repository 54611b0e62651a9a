"""Naive row-by-row reference implementations of jobs that SQL cannot express. They share no logic with the library."""
