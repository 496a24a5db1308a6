"""Preparing a text corpus for language-model training, on Spark."""
