"""Text preprocessing for language-model training: filtering, deduplication, tokenization, packing and formatting.

Conventions for every operator in this package:

- Null text is treated as an empty string, and empty input produces an empty result.
- Every row is a separate record, even if its id is null or the row is a duplicate.
- When an operator passes input columns through, its output columns overwrite any with the same name.
"""
