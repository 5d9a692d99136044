"""Structured Streaming jobs over folders of incoming log files.

Late rows are counted no matter how late they arrive, so the totals, metrics and monitor jobs retain their state
indefinitely; on a cluster, use the RocksDB state store. Abandoned-episode detection instead evicts its state with
event-time timers. Each job stores its checkpoint and output under one ``target`` folder, and restarting it on that
folder resumes without data loss or duplicates.
"""
