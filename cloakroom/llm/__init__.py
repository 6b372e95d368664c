"""Text corpus preprocessing for language model training.

Operators take their input column names as arguments. Operators that filter or transform documents pass all other
columns through unchanged, regardless of name. Reporting operators return only their own output columns.
Text is never truncated, and empty input produces an empty result.
"""
