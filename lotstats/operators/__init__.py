"""DataFrame -> DataFrame building blocks of the lot jobs."""
