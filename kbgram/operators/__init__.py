"""DataFrame -> DataFrame building blocks of the knowledge-base jobs."""
