"""Model kernels run inside Spark tasks, one series at a time."""
