"""Rating analytics, rating prediction and recommendations on PySpark.

Each package builds on the ones before it:

- ``functions``: column expressions.
- ``sources``: reading and writing text files and tables.
- ``operators``: DataFrame transformations.
- ``models``: fitting, tuning, evaluating and applying predictors.
- ``plans``: batch jobs that write their results to a directory.
- ``streaming``: jobs that incrementally update a stored table from a stream.
- ``queries``: entry points that run all of the above on a directory of stored tables.
"""

__version__ = "0.1.0"
