"""Streaming jobs that incrementally update tables as flat rows arrive in an input folder.

Releases can arrive years late and out of order, so no job uses a watermark or drops late data.
Results are independent of batch boundaries, arrival order and restarts.
"""
