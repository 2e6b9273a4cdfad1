"""DataFrame -> DataFrame operators of the feedback jobs."""
