"""Batch jobs, organized by domain.

Each module contains DataFrame transformations and the jobs that apply them to the tables in a data
directory. Jobs that write output take an ``out_dir`` and store their tables in a dedicated
subdirectory of it; if it is omitted, they use a new directory in the shared workspace.
"""
