"""DataFrame -> DataFrame building blocks. Every operator takes its key and column names as arguments."""
