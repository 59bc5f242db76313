"""helixlake: a Spark-native lake for sequencing reads.

FASTQ uploads are validated, quarantined or tagged, turned into one row per
read with length and GC content, classified, written as CSV and as Parquet
partitioned by sample, and summarised per sample with DataFrames and SQL.
Every step is a lazy DataFrame plan or a Spark write; nothing is collected to
the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
