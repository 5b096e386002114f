"""Training corpus preparation: deduplication, language and quality scoring, mixing and tokenization.

Operators named ``with_...`` add columns to the input DataFrame. Existing columns with the same names are
replaced; all others pass through. IDs are integers, and null text is treated as an empty string.
"""
