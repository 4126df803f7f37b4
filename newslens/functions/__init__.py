"""Column expressions shared by the operators: built-in Spark expressions, except
``nfc``, an Arrow-batched pandas UDF, since Spark has no Unicode normaliser."""

from newslens.functions.feedback import (
    article_label,
    decimal_text,
    normalize_platform,
    platform_of,
    slice_array,
    topic_of,
)
from newslens.functions.scores import is_padded_score, parse_score
from newslens.functions.text import (
    clean_word,
    nfc,
    publish_day,
    published_at,
    published_at_exact,
    text_contains,
    title_key,
    tokens,
    word_set,
)

__all__ = [
    "article_label",
    "clean_word",
    "decimal_text",
    "nfc",
    "published_at",
    "published_at_exact",
    "is_padded_score",
    "normalize_platform",
    "parse_score",
    "platform_of",
    "publish_day",
    "slice_array",
    "text_contains",
    "title_key",
    "tokens",
    "topic_of",
    "word_set",
]
