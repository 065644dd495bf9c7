"""DataFrame -> DataFrame building blocks used by the roster jobs."""
