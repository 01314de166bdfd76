"""Structured Streaming jobs: weather extracts and scenario lines as they arrive.

Both jobs read a landing folder as a checkpointed file stream and do their work in
``foreachBatch``: the batch logic is the same DataFrame code as the batch jobs, and every write is
an idempotent replace (of the whole output, or of the affected partitions), so a micro-batch that
is replayed after a failure or restart leaves the same result.
"""
