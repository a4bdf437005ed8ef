"""Structured Streaming jobs that update results incrementally as comments and ratings arrive.

Late data is never dropped, and results are independent of batch boundaries and restarts.
"""
