"""The named jobs.  Each takes source DataFrames (or a session and folder)
and returns the job's result as a DataFrame."""
