"""Text preprocessing for LLM training: filtering, deduplication, scoring and tokenization.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns.
``chronofleet.llm.queries`` applies each operator to the tables in a data folder.
"""
