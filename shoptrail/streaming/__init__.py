"""Structured Streaming jobs that incrementally update tables and models as files arrive.

State never expires and there is no watermark, so late data is always processed. Every job can be stopped
at any time and restarted on the same output folder with exactly-once guarantees.
"""
