"""Structured Streaming jobs over the crawl inputs.

Each job reads an input folder as a file stream in arrival order, keeps
its progress in a checkpoint location, and writes through a sink that
commits each micro-batch once: the file sink's own log, or a
``foreachBatch`` writer that overwrites the folder of its batch id.  A job
stopped at any point resumes from its checkpoint without losing or
repeating input rows.
"""
