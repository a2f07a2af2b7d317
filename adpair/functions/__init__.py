"""Column expressions shared by the batch and streaming jobs."""

from adpair.functions.json import (
    JSON_OPTIONS,
    is_empty_object_text,
    is_object,
    json_long,
    parse_object,
    parse_whole_object,
    utf8_text,
)

__all__ = [
    "JSON_OPTIONS",
    "is_empty_object_text",
    "is_object",
    "json_long",
    "parse_object",
    "parse_whole_object",
    "utf8_text",
]
