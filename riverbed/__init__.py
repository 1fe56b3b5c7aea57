"""riverbed: stream and table analytics expressed as Spark DataFrame jobs.

Every operator is a plain function from DataFrame to DataFrame that composes
with ``DataFrame.transform``.  Order-sensitive operators (running aggregates,
count windows, watermarks, sessions) take an explicit ordering column, because
a DataFrame has no arrival order of its own.
"""

__version__ = "0.1.0"
