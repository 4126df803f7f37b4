"""Named analyses over a dataset folder.

Each function takes a session and the folder holding news.parquet,
feedback.parquet and popularity_polls.parquet, and returns a lazy DataFrame.
Nothing is collected; the caller decides whether to show, write or count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.config import TRACKED_TOPICS, VOCABULARY_SIZE
from newslens.operators import approx, articles, insights, keywords, outlets, polls, similarity
from newslens.operators import cooccurrence as co
from newslens.operators import popularity as pop
from newslens.operators import sentiment as sen
from newslens.operators import series, timelines
from newslens.operators import words
from newslens.operators.vocabulary import top_words
from newslens.plans import ingest
from newslens.sources.tables import feedback_table, news_table, polls_table

# Word frequencies -----------------------------------------------------------------


def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every title word over all articles: (word, n)."""
    return words.word_counts(news_table(spark, data_dir), "title")


def title_word_counts_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title word occurrences per topic value: (topic, word, n)."""
    return words.word_counts(news_table(spark, data_dir), "title", by=("topic",))


def title_word_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title word occurrences per publication day: (day, word, n)."""
    return words.word_counts(news_table(spark, data_dir), "title", by=("day",))


def headline_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every headline word over articles with a headline: (word, n)."""
    return words.word_counts(news_table(spark, data_dir), "headline")


def headline_word_counts_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline word occurrences per topic value: (topic, word, n)."""
    return words.word_counts(news_table(spark, data_dir), "headline", by=("topic",))


def headline_word_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline word occurrences per publication day: (day, word, n)."""
    return words.word_counts(news_table(spark, data_dir), "headline", by=("day",))


def word_counts_by_topic_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title word occurrences per topic and day: (topic, day, word, n)."""
    return words.word_counts(news_table(spark, data_dir), "title", by=("topic", "day"))


def word_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six word-count result sets in one frame:
    (field, grouping, group_value, word, n)."""
    return words.word_frequency(news_table(spark, data_dir))


def vocabulary_size_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts, tokens and distinct words per field and topic value."""
    return words.vocabulary_size(news_table(spark, data_dir))


def title_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent title word pairs per topic value: (topic, first, second, n)."""
    return words.bigram_counts(news_table(spark, data_dir), "title")


def headline_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent headline word pairs per topic value: (topic, first, second, n)."""
    return words.bigram_counts(news_table(spark, data_dir), "headline")


def topic_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked topic's share of the day's articles: (day, topic, n_articles,
    day_articles, share)."""
    return articles.topic_share_by_day(news_table(spark, data_dir))


def outlet_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outlet's share of articles in each tracked topic: (source, topic,
    n_articles, outlet_articles, share)."""
    return articles.outlet_topic_mix(news_table(spark, data_dir))


# Vocabularies and co-occurrence ---------------------------------------------------


def title_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked topic's 100 most frequent title words: (topic, rank, word, n)."""
    return top_words(news_table(spark, data_dir), "title", TRACKED_TOPICS, VOCABULARY_SIZE)


def headline_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked topic's 100 most frequent headline words: (topic, rank, word, n)."""
    return top_words(news_table(spark, data_dir), "headline", TRACKED_TOPICS, VOCABULARY_SIZE)


def title_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title co-occurrence cells, substring matching, zeros included."""
    return co.cooccurrence(news_table(spark, data_dir), "title", match="substring")


def headline_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline co-occurrence cells, substring matching, zeros included."""
    return co.cooccurrence(news_table(spark, data_dir), "headline", match="substring")


def title_cooccurrence_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title co-occurrence cells where a word must equal a whole token."""
    return co.cooccurrence(news_table(spark, data_dir), "title", match="token")


def headline_cooccurrence_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline co-occurrence cells where a word must equal a whole token."""
    return co.cooccurrence(news_table(spark, data_dir), "headline", match="token")


def cooccurrence_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title matrices as one array row per topic and vocabulary word."""
    return co.matrix_rows(title_cooccurrence(spark, data_dir))


def cooccurrence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix rows of both fields: (field, topic, rank_i, word_i, counts)."""
    news = news_table(spark, data_dir)
    parts = [co.matrix_rows(co.cooccurrence(news, f)).select(F.lit(f).alias("field"), "*")
             for f in ("title", "headline")]
    return parts[0].unionByName(parts[1])


def vocabulary_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked-topic title row, the ranks of its topic's top words it contains."""
    return co.vocabulary_matches(news_table(spark, data_dir))


# Sentiment ------------------------------------------------------------------------


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked topic: articles, valid-score counts, sums and means."""
    return sen.sentiment_summary(news_table(spark, data_dir))


def sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment report's figures (same rows as the summary)."""
    return sen.sentiment_summary(news_table(spark, data_dir))


def sentiment_report_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary as (field, stat, topic, value) rows."""
    return sen.sentiment_long(sen.sentiment_summary(news_table(spark, data_dir)))


def title_sentiment_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of valid title scores per tracked topic: (topic, title_sum)."""
    return sentiment_summary(spark, data_dir).select("topic", "title_sum")


def headline_sentiment_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of valid headline scores per tracked topic: (topic, headline_sum)."""
    return sentiment_summary(spark, data_dir).select("topic", "headline_sum")


def title_sentiment_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid title score per tracked topic: (topic, title_avg)."""
    return sentiment_summary(spark, data_dir).select("topic", "title_avg")


def headline_sentiment_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid headline score per tracked topic: (topic, headline_avg)."""
    return sentiment_summary(spark, data_dir).select("topic", "headline_avg")


def topic_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article rows per tracked topic, copies included: (topic, n_articles)."""
    return sentiment_summary(spark, data_dir).select("topic", "n_articles")


def sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean sentiment per tracked topic."""
    return sen.sentiment_by_day(news_table(spark, data_dir))


def sentiment_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment per outlet with at least 20 articles."""
    return sen.sentiment_by_source(news_table(spark, data_dir))


def sentiment_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, malformed and padded scores per topic value and field."""
    return sen.score_quality(news_table(spark, data_dir))


# Popularity -----------------------------------------------------------------------


def popularity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly average popularity per platform file and article: (platform, topic, IDLink, avg_popularity)."""
    return pop.popularity_hourly(feedback_table(spark, data_dir))


def popularity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily average popularity per platform file and article: (platform, topic, IDLink, avg_popularity)."""
    return pop.popularity_daily(feedback_table(spark, data_dir))


def popularity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both grains with report lines: (platform, topic, grain, IDLink, avg_popularity, line)."""
    return pop.popularity_report(feedback_table(spark, data_dir))


def popularity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines with their place in each (platform, grain) report."""
    return pop.popularity_lines(feedback_table(spark, data_dir))


def popularity_by_topic_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, maximum and zero share of daily averages per platform and topic."""
    return pop.popularity_by_topic_platform(feedback_table(spark, data_dir))


def popularity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile of each article's daily average within its platform."""
    return pop.popularity_deciles(feedback_table(spark, data_dir))


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily averages per platform and topic."""
    return pop.approx_popularity_quantiles(feedback_table(spark, data_dir))


def top_articles_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most popular articles at 48 hours per platform and topic, with their titles."""
    return pop.top_articles(feedback_table(spark, data_dir),
                            news_table(spark, data_dir, with_position=True))


def feedback_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly-sampled slices in long form: (platform, topic, IDLink, slice, value)."""
    return series.slices_long(feedback_table(spark, data_dir))


def feedback_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slice of every known-platform row: (platform, topic, IDLink, slice, popularity)."""
    return series.feedback_long(feedback_table(spark, data_dir))


def popularity_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity gained in each hour by articles that occur once in their file."""
    return series.popularity_increments(feedback_table(spark, data_dir))


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of the largest gain per article and platform file."""
    return series.peak_hour(feedback_table(spark, data_dir))


def first_observed_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """First observed slice and the 24- and 48-hour values per feedback key."""
    return series.first_observed_slice(feedback_table(spark, data_dir))


def feedback_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feedback file: unobserved, late-starting, null-holding and decreasing series."""
    return series.feedback_quality(feedback_table(spark, data_dir))


def feedback_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDLinks repeated within one feedback file, exact copies told from conflicts."""
    return series.duplicate_ids(feedback_table(spark, data_dir))


# Article identity and coverage ------------------------------------------------------


def duplicate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDLinks with several rows: copies and re-edited versions."""
    return articles.duplicate_articles(news_table(spark, data_dir))


def news_upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current article per IDLink: the last row in file order, with its row count."""
    cols = ("IDLink", "Title", "Headline", "Source", "Topic", "PublishDate", "SentimentTitle",
            "SentimentHeadline")
    return articles.last_rows(news_table(spark, data_dir, with_position=True), cols).drop(
        "_file", "_pos")


def same_title_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles shared by different IDLinks after normalising case, accents and spaces."""
    return articles.same_title_articles(news_table(spark, data_dir))


def articles_by_source_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article rows per outlet, topic and publication day."""
    return articles.articles_by_source_day(news_table(spark, data_dir))


def news_feedback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per IDLink: whether it has an article and feedback on each platform."""
    return articles.feedback_coverage(news_table(spark, data_dir), feedback_table(spark, data_dir))


def news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed article rows that pass validation (IDLink and Title present)."""
    return ingest.split_news(news_table(spark, data_dir))[0]


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of articles whose title word sets have Jaccard similarity of at least 0.8."""
    return similarity.near_duplicate_titles(news_table(spark, data_dir, with_position=True))


def duplicate_article_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of articles linked by chains of near-duplicate titles."""
    return similarity.duplicate_article_groups(news_table(spark, data_dir, with_position=True))


def stratified_article_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 1% of each tracked topic's articles, drawn independently per IDLink."""
    return approx.stratified_sample(news_table(spark, data_dir, with_position=True))


# Estimates --------------------------------------------------------------------------


def approx_distinct_words_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct title words per topic value (HyperLogLog++)."""
    return approx.approx_distinct_words(news_table(spark, data_dir))


def approx_top_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 100 most frequent title words per tracked topic (frequent-items sketch)."""
    return approx.approx_top_words(news_table(spark, data_dir))


# Keywords ---------------------------------------------------------------------------


def topic_word_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often a word appears in a topic's titles than in all titles."""
    return keywords.topic_word_lift(news_table(spark, data_dir))


def tfidf_topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 tf-idf keywords per tracked topic, each topic's titles one document."""
    return keywords.tfidf_keywords(news_table(spark, data_dir))


def word_pair_pmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pointwise mutual information of title word pairs within each tracked topic."""
    return keywords.word_pair_pmi(news_table(spark, data_dir))


def trending_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words whose daily count jumps above their trailing seven-day mean."""
    return keywords.trending_words(news_table(spark, data_dir))


def keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of each tracked topic's top title words over their co-occurrence graph."""
    return keywords.keyword_rank(news_table(spark, data_dir))


# News and popularity together -------------------------------------------------------


# Poll log ---------------------------------------------------------------------------


def feedback_series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current popularity per article and platform over the whole poll log."""
    return polls.latest_popularity(polls.clean_polls(polls_table(spark, data_dir)))


def poll_series_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 144-slice popularity series per article and platform rebuilt from the poll log."""
    starts = polls.article_starts(news_table(spark, data_dir, with_position=True))
    return polls.series_from_polls(polls.clean_polls(polls_table(spark, data_dir)), starts)


def poll_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, failures, delays and unknown articles in the poll log per day and platform."""
    return insights.poll_log_quality(polls_table(spark, data_dir), news_table(spark, data_dir))


# Publishing -----------------------------------------------------------------------


def attention_half_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon articles reach half of their 48-hour popularity, per platform and topic."""
    return insights.attention_half_life(feedback_table(spark, data_dir))


def popularity_by_publish_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity by weekday and hour of publication per platform."""
    return insights.popularity_by_publish_hour(feedback_table(spark, data_dir),
                                               news_table(spark, data_dir, with_position=True))


def topic_sentiment_by_platform_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean title sentiment by popularity decile per platform."""
    return insights.sentiment_by_reach(feedback_table(spark, data_dir),
                                       news_table(spark, data_dir, with_position=True))


# Whole analysis ---------------------------------------------------------------------


def analysis_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four analyses on the dataset folder's article and feedback tables,
    write every report to a new folder under the checkpoint root, and return
    (report, path, rows)."""
    from newslens.plans.reports import run_analysis
    from newslens.session import work_dir
    from newslens.sources.tables import table_path

    return run_analysis(spark, table_path(data_dir, "news"), table_path(data_dir, "feedback"),
                        work_dir(spark, "analysis"))


# Models -----------------------------------------------------------------------------


def title_word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a word is in unusually many titles of a tracked topic."""
    return timelines.title_word_bursts(news_table(spark, data_dir))


def sentiment_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked topic's time line in periods of steady title sentiment."""
    return timelines.sentiment_change_points(news_table(spark, data_dir))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which polling a platform brought no reading for longer than one slice."""
    return polls.poll_outages(polls.clean_polls(polls_table(spark, data_dir)))


def outlet_reach_at_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest reading of an outlet's other articles before each new article, per platform."""
    return outlets.outlet_reach_at_publication(news_table(spark, data_dir, with_position=True),
                                               polls.clean_polls(polls_table(spark, data_dir)))
