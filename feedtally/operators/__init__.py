"""DataFrame transformations shared by the batch and streaming jobs.

By convention, ``posts`` takes countable posts from the archive or the topic, and ``by`` takes additional
grouping columns, such as ``batch_start``. Without ``by``, the input is treated as a single batch.
"""
