"""The batch jobs.

A job takes a session and the folder of the input tables, and returns its main result. Jobs that
write also take ``output_dir``; without one they write to a new folder in the session's shared
scratch folder. Jobs that need the feature table take ``mart``, which chooses its period and whether
it is computed or read from storage.
"""
