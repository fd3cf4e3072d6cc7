"""wordloom: text-corpus statistics and small table analytics on Spark DataFrames.

Sub-packages:

* ``functions`` - column expressions: tokenizers, token classes, text formats.
* ``sources``   - readers and writers for line tables, text folders, count files and CSV.
* ``operators`` - DataFrame-to-DataFrame building blocks: token tables, pairs,
  neighbour counts, frequency tables, rankings, table statistics, sketches,
  keyed upsert tables.
* ``plans``     - the end-to-end queries and jobs built from the operators.
* ``streaming`` - Structured Streaming versions of the running counts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
