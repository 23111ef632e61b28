"""Runnable jobs that connect input tables, operators and outputs.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write output also take ``output_dir``; see ``airledger.sources.workspace.Workspace``. Jobs given
a ``warehouse_dir`` read the tables that ingest wrote there instead of deriving them from the
message log.
"""
