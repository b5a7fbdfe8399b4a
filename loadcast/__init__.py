"""loadcast: probabilistic load forecasting over large panels of meter readings on Spark.

Every operator takes and returns Spark DataFrames, so a whole pipeline (ingest, clean, enrich,
split, validate, window, forecast, score) is one lazy plan that Catalyst optimises and the
cluster executes.  Sub-packages:

- ``sources``    text, CSV and Parquet readers and writers
- ``functions``  column expressions (time codes, calendar, normal distribution, softplus)
- ``operators``  DataFrame-in, DataFrame-out steps
- ``models``     data-parallel training of the dense and convolutional forecasters
- ``plans``      composed jobs over a folder of tables
- ``streaming``  incremental merging of arriving readings
"""

__version__ = "0.1.0"
