"""Output writers. They never overwrite or delete data from previous runs."""
