"""Operators for preparing LLM training data from a table of documents.

Each operator takes a DataFrame with an integer `doc_id` and a string `text`. Other columns are
ignored unless the operator documents them, so they never collide with its internal columns. Null
text is treated as an empty string, text is never truncated, and empty input yields empty output.

The license and secret scans process each row independently. All other operators compare documents
by id, so they drop rows with a null `doc_id` and deduplicate on it; see
`corpus.deduplicate_by_doc_id`.
"""
