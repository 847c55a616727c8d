"""Structured Streaming jobs over a landing folder of flight-line files.

Each job reads the folder as a file stream with the flight-line schema and
keeps its progress in a checkpoint folder, so a stopped job resumes where it
stopped.  Tables they maintain are append-only logs tagged with the
micro-batch id; readers take the latest row per key.  A batch that Spark
re-executes after a failure writes the same rows again, which the readers
collapse, so no line is counted twice or lost.
"""
