"""Operators that prepare text collections for language-model training.

Each module holds one operator as DataFrame-to-DataFrame functions and the
job that applies it to the tables of a folder. Nothing else in the library
imports this subpackage.
"""
