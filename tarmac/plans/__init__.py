"""Jobs: each reads the input tables from a folder and returns one result table.

Every job has the signature ``job(spark, tables_dir, out_dir=None)``;
jobs that write files put them under ``out_dir`` or, when it is not given,
under a fresh folder in the session's shared checkpoint folder.
"""
