"""kiln: Spark jobs for a text, web-log and wide-column data shop.

The package is a library of functions from DataFrames to DataFrames:

* ``kiln.functions``  column expressions (line splitting, tokens, log parsing,
  delimited fields, byte codecs for cell values);
* ``kiln.sources``    readers for tables, folders of text files and counters;
* ``kiln.sinks``      text, partitioned and counter writers;
* ``kiln.operators``  the data work: corpus statistics, record jobs, log
  cleaning, Parquet conversion and versioned wide-column cells;
* ``kiln.plans``      whole jobs that bind the operators to a folder of input
  tables, write their outputs and return the result;
* ``kiln.streaming``  Structured Streaming versions of the incremental jobs.

Everything is expressed with built-in Spark SQL expressions so that Catalyst
can prune columns, push filters to Parquet and keep work inside whole-stage
code generation.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
