"""Prepare language model training data from a raw text corpus: filter, deduplicate, score, audit and pack.

Document operators take a DataFrame with an integer `doc_id` and a string `text`, and follow these conventions:

- Null text is treated as empty. Texts are never truncated, and invalid UTF-8 bytes are decoded as U+FFFD.
- A document is identified by its (id, text) pair. Null ids are valid and sort last. Rows with the same id but
  different texts are different documents. Duplicate rows each produce an identical output row.
- Other columns are ignored regardless of their names. Operators that return documents pass them through unchanged.
- Empty input produces an empty result with the usual schema.
- Words, shingles, lines and texts are compared by 64-bit hashes, unless an operator documents otherwise.
- Results are independent of partitioning and row order.

Intermediate tables are written under `spark.checkpoint.dir`, so losing an executor only reruns its active tasks.
"""
