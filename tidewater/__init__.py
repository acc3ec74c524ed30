"""tidewater: turn messy collected records into clean, enriched and ranked Spark tables.

The package is a set of plain functions from DataFrames to DataFrames, grouped by
what they work on:

* ``sources``   - declared table schemas, file readers and writers, stored-page extraction
* ``functions`` - column expressions: text cleaning, address keys, geodesic distance
* ``operators`` - table jobs: listing cleaning, address linkage, spatial features,
                  profiling, ballots, growth curves, vectors, text and models
* ``plans``     - whole jobs that chain operators and persist their stages
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
