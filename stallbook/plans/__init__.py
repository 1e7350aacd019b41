"""Multi-step jobs that write to a warehouse.

Each job writes to the ``output`` folder, or to a new scratch warehouse if none is given, and
returns a DataFrame describing the result. Rerunning a job, including after an interruption,
overwrites its output.
"""
