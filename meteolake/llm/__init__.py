"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies each
of them to a whole folder of tables. Nothing else in the library imports this
package.
"""
