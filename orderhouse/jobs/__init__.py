"""Runnable jobs: ``job(spark, root, ...)`` reads the exported tables under ``root`` (one
``<table>.parquet`` each), runs its plan, writes the tables the job owns into a
``TableStore`` and returns the result as a DataFrame.

When no store is passed, a job writes into a fresh store for that run under the session's
warehouse folder, so reruns never collide.
"""
