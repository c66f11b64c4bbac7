"""Text preprocessing for LLMs: filtering, deduplication, pseudonymisation and tokenization.

Document operators take a DataFrame with an integer ``doc_id`` column and a string ``text`` column.
Nothing else in Tillhouse depends on this package.
"""
