"""DataFrame -> DataFrame operators of the football pipelines."""
