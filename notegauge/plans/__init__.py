"""Batch jobs. Each reads a folder of tables, writes an output folder and returns its main result.

Rerunning a job overwrites its output. If no output folder is given, the job writes to a new folder
in the cluster's scratch storage, which is useful for trial runs.
"""
