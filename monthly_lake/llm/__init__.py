"""Preparation of text corpora for training: filters, de-duplication, mixing, tokenisation and scoring.

Every operator takes DataFrames with the columns it names and any others, which it carries along untouched.
Nothing else in the library imports this package.
"""
