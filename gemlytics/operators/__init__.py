"""DataFrame -> DataFrame building blocks.  Each works on batch and streaming
DataFrames alike."""
