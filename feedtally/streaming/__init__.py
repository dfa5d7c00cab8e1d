"""Structured Streaming jobs that consume the topic.

No job sets a watermark: records are counted by arrival time no matter how late they are read, so results
do not depend on micro-batch boundaries or on when a job was stopped and restarted.
"""
