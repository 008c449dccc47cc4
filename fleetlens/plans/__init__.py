"""Queries and jobs: each public function takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds one parquet file or folder per table (`measurements.parquet`,
`requests.parquet`, ...).  Jobs that write tables do so under the session's
shared checkpoint folder and return what they stored.
"""
