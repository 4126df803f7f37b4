"""Everything known about an article in one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.scores import parse_score
from newslens.functions.text import published_at
from newslens.operators.articles import last_rows
from newslens.operators.polls import clean_polls, latest_popularity
from newslens.operators.popularity import popularity_both

AVERAGES = "array<struct<platform:string,topic:string,hourly_avg:double,daily_avg:double>>"
LATEST = "array<struct<platform:string,latest_polled_at:timestamp,popularity:bigint>>"


def listed(name: str, kind: str, *fields: str) -> Column:
    """The group's rows as an array in order of their first fields."""
    return F.sort_array(F.collect_list(F.struct(*fields))).cast(kind).alias(name)


def article_profiles(news: DataFrame, feedback: DataFrame, polls: DataFrame) -> DataFrame:
    """(IDLink, title, headline, source, topic, published_at, sentiment_title,
    sentiment_headline, averages, latest): one row per IDLink of ``news``, which needs file
    positions, from its last row.

    ``averages`` has the hourly and daily average of each feedback file with the article,
    ``latest`` its latest reading on each platform; both are empty where there is nothing.
    Feedback and polls are brought to one row per article before they meet the articles, so
    no join multiplies rows, and a heavily polled article is one row there too."""
    grain = lambda name: F.max(F.when(F.col("grain") == name, F.col("avg_popularity")))
    averages = popularity_both(feedback).groupBy("IDLink", "platform", "topic").agg(
        grain("hour").alias("hourly_avg"), grain("day").alias("daily_avg")).groupBy("IDLink").agg(
        listed("averages", AVERAGES, "platform", "topic", "hourly_avg", "daily_avg"))
    latest = latest_popularity(clean_polls(polls)).groupBy("IDLink").agg(
        listed("latest", LATEST, "platform", "latest_polled_at", "popularity"))
    return last_rows(news, with_count=False).join(averages, "IDLink", "left").join(latest, "IDLink", "left").select(
        "IDLink", F.col("Title").alias("title"), F.col("Headline").alias("headline"), F.col("Source").alias("source"),
        F.col("Topic").alias("topic"), published_at("PublishDate").alias("published_at"),
        parse_score("SentimentTitle").alias("sentiment_title"), parse_score("SentimentHeadline").alias("sentiment_headline"),
        F.coalesce("averages", F.array().cast(AVERAGES)).alias("averages"), F.coalesce("latest", F.array().cast(LATEST)).alias("latest"))
