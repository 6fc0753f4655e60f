"""Runnable jobs: each standard report or job as a function of (spark, tables_dir)."""
