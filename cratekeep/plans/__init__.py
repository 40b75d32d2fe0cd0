"""Batch jobs. Each takes a session and the folder of the input tables and returns its main result.

Jobs that produce something to keep also take ``out_dir`` and publish it there as a snapshot; without
``out_dir`` they use a fresh folder in the shared workspace. Beside the jobs lie their results restated in
plain SQL, which the tests run on DuckDB.
"""
