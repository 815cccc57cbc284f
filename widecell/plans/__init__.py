"""Jobs over stored tables: each takes a session and the folder holding the
tables and returns a DataFrame.  They compose the operators and are what a
scheduler or notebook runs.
"""
