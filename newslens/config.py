"""Constants of the news data model.

The defaults follow the original analysis: four tracked topic codes, three
platforms, and a 48-hour series of 144 twenty-minute slices, so that 3 slices
make an hour and 72 make a day.
"""

# Tracked topic codes, matched exactly (case and spaces matter).
TRACKED_TOPICS = ("economy", "obama", "microsoft", "palestine")

# Platforms of the feedback files, as they appear before '_' in a file name.
PLATFORMS = ("Facebook", "GooglePlus", "LinkedIn")

# Number of slices in a popularity series and slices per hour and per day.
SLICES = 144
HOUR_STRIDE = 3
DAY_STRIDE = 72

# Size of a co-occurrence vocabulary.
VOCABULARY_SIZE = 100

# Columns of the article table, in file order.
NEWS_COLUMNS = (
    "IDLink",
    "Title",
    "Headline",
    "Source",
    "Topic",
    "PublishDate",
    "SentimentTitle",
    "SentimentHeadline",
    "Facebook",
    "GooglePlus",
    "LinkedIn",
)


def slice_names(stride: int = 1, n_slices: int = SLICES) -> list[str]:
    """Names of the sampled slice columns: TS<stride>, TS<2*stride>, ... TS<n_slices>."""
    return [f"TS{k}" for k in range(stride, n_slices + 1, stride)]
