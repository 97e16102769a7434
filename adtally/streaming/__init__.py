"""Structured Streaming jobs that count every row exactly once, however late it arrives.

Billing cannot drop late rows, so there is no watermark to evict state. Instead, the stored tables serve
as the state, and each micro-batch is merged into the data it affects.
"""
