"""Column expressions and UDFs shared by the jobs."""

from rougegate.functions.json_fields import JsonRecord, parse_record
from rougegate.functions.lcs import lcs_alignment, lcs_common, lcs_len, lcs_length
from rougegate.functions.text import TOKEN_PATTERN, UNICODE_WHITESPACE, strip_ws, tokenize

__all__ = [
    "JsonRecord", "parse_record", "lcs_alignment", "lcs_common", "lcs_len",
    "lcs_length", "TOKEN_PATTERN", "UNICODE_WHITESPACE", "strip_ws", "tokenize",
]
