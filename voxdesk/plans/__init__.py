"""Jobs over a folder of feedback tables: each takes (spark, data_dir) and
returns the job's result DataFrame."""
