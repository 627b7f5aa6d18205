"""Operators that prepare text, url and vector tables for language-model training.

Each module holds one operator with its own parameters; ``queries`` applies
them to the tables of an input folder.
"""
