"""Runnable jobs of (spark, root): read the raw tables under a root and run operators."""
