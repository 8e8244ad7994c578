"""Named jobs over a folder of campaign tables, each taking ``(spark, folder)`` and keyword
parameters; ``sql/`` holds the SQL stating each report's expected result."""
