"""Readers for the article, feedback and poll tables."""

from newslens.sources.feedback import read_feedback, read_feedback_files
from newslens.sources.news import read_news, with_file_order
from newslens.sources.tables import feedback_table, news_table, polls_table

__all__ = [
    "feedback_table",
    "news_table",
    "polls_table",
    "read_feedback",
    "read_feedback_files",
    "read_news",
    "with_file_order",
]
