"""Preparing large text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (or page addresses); ``queries``
applies them to the tables of a folder.  Nothing outside this package imports it.
"""
