"""Preparation of text corpora for language-model training.

Each module holds one operator: a function of DataFrames that works on any
table with the columns it names. ``queries`` applies them to the tables of a
folder.
"""
