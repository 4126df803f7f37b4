"""DataFrame -> DataFrame analytics over articles, feedback series and polls."""
