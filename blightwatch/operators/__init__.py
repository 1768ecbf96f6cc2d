"""DataFrame -> DataFrame steps of the blight job."""
