"""quarry: Spark-native jobs for a movie catalogue, text, request logs,
cluster metric samples and a small digit classifier.

Every job is a plain function over DataFrames; nothing runs until an action.
Sub-packages:

- ``sources``   readers and writers with explicit schemas
- ``functions`` column expressions shared by the operators
- ``operators`` composable DataFrame -> DataFrame steps
- ``plans``     whole jobs, each taking a session and a table folder
- ``streaming`` Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"
