"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise,
null text is treated as empty, a null id is treated as a regular id, extra columns are ignored
regardless of name, and empty input produces empty output. Operators that compare documents run
Spark jobs eagerly and write intermediate tables to the shared directory.
"""
