"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and parameters and returns a DataFrame; the
module :mod:`spark_triage.llm.jobs` applies them to a folder of tables.
"""
