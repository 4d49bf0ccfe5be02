"""Column expressions shared by the jobs; all run inside the JVM."""

from tidewater.functions.hashing import register_scaled_hash, scaled_string_hash
from tidewater.functions.parsing import (
    parse_delimited,
    parse_reading_message,
    parse_untrimmed_message,
    parsed_rows,
)
from tidewater.functions.strings import java_split, java_trim, single_space_tokens, whitespace_tokens

__all__ = [
    "java_split",
    "java_trim",
    "parse_delimited",
    "parse_reading_message",
    "parse_untrimmed_message",
    "parsed_rows",
    "register_scaled_hash",
    "scaled_string_hash",
    "single_space_tokens",
    "whitespace_tokens",
]
