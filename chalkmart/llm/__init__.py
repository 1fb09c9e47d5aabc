"""LLM text preprocessing: filtering, deduplication, scoring, search and tokenization.

The operators take `documents`, a DataFrame with a bigint `doc_id` and a string `text`. Unless
documented otherwise, every operator follows these rules:

- Null text is treated as an empty string. Text is never truncated.
- Every row gets a result, even if its id is null or duplicated. Empty input gives empty output.
- Other columns pass through, but are overwritten if they share a name with an output column.

Nothing else in the library imports this package.
"""
