"""parcelflow: turn planning-data snapshots into clean, query-ready served tables on Spark.

Subpackages:
  sources    read and write project tables, pipe-delimited extracts and relational targets
  functions  column-level helpers (blank handling, JSON falsiness, ARNs, geometry)
  operators  table-level transformations (exports, catalogue roll-ups, maintenance, facts)
  plans      end-to-end loads that publish served tables, and runnable jobs over a folder
  streaming  the same loads driven by Structured Streaming
"""

__version__ = "0.1.0"
