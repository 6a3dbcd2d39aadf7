"""Runnable jobs (``jobs``), source loads (``loads``) and warehouse builds and writes (``warehouse``)."""
