"""Jobs over the labelled description export (``description_extract``).

The export holds one row per exported event version with its group's
category and an HTML description.  These jobs filter and label it, clean and
tokenize the descriptions, profile it, and round-trip it through CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions import text as tx
from feedyard.operators.labels import TWO_CLASSES, binarize, drop_incomplete
from feedyard.operators.labels import two_class_filter as keep_two_classes
from feedyard.operators.profile import class_counts as frequency
from feedyard.operators.profile import table_profile as profile
from feedyard.operators.sampling import split_sides
from feedyard.schema import EXTRACT_SCHEMA
from feedyard.session import fresh_dir
from feedyard.sources.csv import read_csv, write_csv
from feedyard.sources.tables import read_table

SPLIT_SEED = 123


def extract(spark: SparkSession, root: str) -> DataFrame:
    """The labelled description export under ``root``."""
    return read_table(spark, root, "description_extract")


def stop_words(spark: SparkSession, root: str) -> list[str]:
    """The stop-word list under ``root`` (a fixed, bounded table)."""
    return tx.load_stop_words(read_table(spark, root, "stop_words"))


def two_class_filter(spark: SparkSession, root: str) -> DataFrame:
    """Export rows whose category is exactly tech or outdoors/adventure."""
    return keep_two_classes(extract(spark, root), TWO_CLASSES)


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Export rows with no NULL in any column."""
    return drop_incomplete(extract(spark, root))


def binarize_category(spark: SparkSession, root: str) -> DataFrame:
    """Description with ``category_bin``: 1 for tech, otherwise 0."""
    return extract(spark, root).select("extract_row", "description", binarize(F.col("category")).alias("category_bin"))


def training_rows(export: DataFrame, words: list[str]) -> DataFrame:
    """Two-class, complete rows with the cleaned description, label and event id."""
    rows = drop_incomplete(keep_two_classes(export, TWO_CLASSES))
    return rows.select(
        "extract_row",
        "event_id",
        tx.clean_description(F.col("description"), words).alias("cleaned"),
        binarize(F.col("category")).alias("category_bin"),
    )


def category_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Two-class, complete export rows with cleaned text and the tech (1) / outdoors (0) label."""
    return training_rows(extract(spark, root), stop_words(spark, root)).select("extract_row", "cleaned", "category_bin")


def split_key() -> F.Column:
    """Split key of the export: the event id, or the export row without one."""
    return F.when(F.col("event_id").isNotNull(), F.concat(F.lit("e:"), F.col("event_id"))).otherwise(
        F.concat(F.lit("r:"), F.col("extract_row").cast("string"))
    )


def split_training_rows(rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Training rows with a reproducible 75/25 ``side``; one event never straddles sides."""
    return split_sides(rows, split_key(), 0.25, seed)


def split_75_25(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Reproducible 75/25 train/test side of each training row, by event id."""
    rows = training_rows(extract(spark, root), stop_words(spark, root))
    return split_training_rows(rows, seed).select("extract_row", "side")


def strip_markup(spark: SparkSession, root: str) -> DataFrame:
    """Export descriptions without tags, scripts, styles and comments, entities decoded."""
    return extract(spark, root).select("extract_row", tx.strip_markup(F.col("description")).alias("text"))


def letter_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case ASCII-letter tokens of each stripped description."""
    text = tx.strip_markup(F.col("description"))
    return extract(spark, root).select("extract_row", tx.letter_tokens(text).alias("tokens"))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Letter tokens without stop words, order and repeats kept."""
    tokens = tx.letter_tokens(tx.strip_markup(F.col("description")))
    words = stop_words(spark, root)
    return extract(spark, root).select("extract_row", tx.remove_stop_words(tokens, words).alias("tokens"))


def clean_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned descriptions: stripped, letter tokens, no stop words, single spaces."""
    words = stop_words(spark, root)
    cleaned = tx.clean_description(F.col("description"), words)
    return extract(spark, root).select("extract_row", cleaned.alias("cleaned"))


def regex_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Raw descriptions split on white space, commas, full stops and double quotes."""
    rows = extract(spark, root).where(F.col("description").isNotNull())
    return rows.select("extract_row", tx.regex_tokens(F.col("description")).alias("words"))


def whitespace_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Raw descriptions split at each white-space character."""
    rows = extract(spark, root).where(F.col("description").isNotNull())
    return rows.select("extract_row", tx.whitespace_tokens(F.col("description")).alias("words"))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, and type and non-NULL count per column, of the export."""
    return profile(extract(spark, root))


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per non-NULL category of the export, largest first."""
    return frequency(extract(spark, root), "category")


def csv_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the export as CSV with a header and read it back with its schema."""
    target = out or fresh_dir(spark, "extract-csv")
    write_csv(extract(spark, root), target)
    return read_csv(spark, target, EXTRACT_SCHEMA)


# Expected results as SQL for DuckDB.

TWO_CLASS_FILTER_SQL = "SELECT * FROM description_extract WHERE category IN ('outdoors/adventure', 'tech')"

DROP_INCOMPLETE_SQL = """
SELECT * FROM description_extract
WHERE extract_row IS NOT NULL AND event_id IS NOT NULL AND group_id IS NOT NULL AND group_name IS NOT NULL
  AND category IS NOT NULL AND status IS NOT NULL AND description IS NOT NULL
"""

BINARIZE_CATEGORY_SQL = """
SELECT extract_row, description, CAST(CASE WHEN category = 'tech' THEN 1 ELSE 0 END AS BIGINT) AS category_bin
FROM description_extract
"""

# Entity decoding for the entities found in the export (&amp; last, so it decodes once).
STRIP_MARKUP_EXPR = """
replace(replace(replace(replace(replace(replace(replace(replace(replace(
  regexp_replace(description,
    '(?is)<script\\b.*?</script\\s*>|<style\\b.*?</style\\s*>|<!--.*?-->|<[/!?]?[a-z][^>]*>', '', 'g'),
  '&quot;', '"'), '&nbsp;', chr(160)), '&middot;', chr(183)), '&copy;', chr(169)),
  '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&')
"""

LETTER_TOKENS_EXPR = (
    f"list_filter(string_split_regex(lower(regexp_replace({STRIP_MARKUP_EXPR}, '[^a-zA-Z]', ' ', 'g')), ' +'), "
    "lambda x: x <> '')"
)

# Queries using the stop-word list join this one-row relation.
STOP_LIST = "(SELECT list(word) AS words FROM stop_words) AS sw"

REMOVE_STOP_WORDS_EXPR = f"list_filter({LETTER_TOKENS_EXPR}, lambda x: NOT list_contains(sw.words, x))"

CLEANED_EXPR = f"array_to_string({REMOVE_STOP_WORDS_EXPR}, ' ')"

STRIP_MARKUP_SQL = f"SELECT extract_row, {STRIP_MARKUP_EXPR} AS text FROM description_extract"
LETTER_TOKENS_SQL = f"SELECT extract_row, {LETTER_TOKENS_EXPR} AS tokens FROM description_extract"
REMOVE_STOP_WORDS_SQL = f"SELECT extract_row, {REMOVE_STOP_WORDS_EXPR} AS tokens FROM description_extract, {STOP_LIST}"
CLEAN_DESCRIPTIONS_SQL = f"SELECT extract_row, {CLEANED_EXPR} AS cleaned FROM description_extract, {STOP_LIST}"

TRAINING_ROWS_SQL = f"""
SELECT extract_row, event_id, {CLEANED_EXPR} AS cleaned,
       CAST(CASE WHEN category = 'tech' THEN 1 ELSE 0 END AS BIGINT) AS category_bin
FROM ({DROP_INCOMPLETE_SQL}) AS d, {STOP_LIST} WHERE category IN ('outdoors/adventure', 'tech')
"""

CATEGORY_TRAINING_ROWS_SQL = f"SELECT extract_row, cleaned, category_bin FROM ({TRAINING_ROWS_SQL})"

SPLIT_75_25_SQL = f"""
SELECT extract_row,
  CASE WHEN CAST(('0x' || substr(md5('{SPLIT_SEED}:' || CASE WHEN event_id IS NOT NULL THEN 'e:' || event_id
         ELSE 'r:' || CAST(extract_row AS VARCHAR) END), 1, 8)) AS BIGINT) % 10000 < 2500
       THEN 'test' ELSE 'train' END AS side
FROM ({TRAINING_ROWS_SQL})
"""

REGEX_TOKENS_SQL = """
SELECT extract_row,
  list_filter(string_split_regex(lower(description), '[ \\t\\n\\v\\f\\r]+|[,."]'), lambda x: x <> '') AS words
FROM description_extract WHERE description IS NOT NULL
"""

WHITESPACE_TOKENS_SQL = """
WITH t AS (SELECT extract_row, regexp_replace(description, '[ \\t\\n\\v\\f\\r]+$', '') AS d
           FROM description_extract WHERE description IS NOT NULL)
SELECT extract_row,
  CASE WHEN d = '' THEN CAST([] AS VARCHAR[]) ELSE string_split_regex(lower(d), '[ \\t\\n\\v\\f\\r]') END AS words
FROM t
"""

TABLE_PROFILE_SQL = """
SELECT * FROM (VALUES
  ('extract_row', 'bigint', (SELECT count(extract_row) FROM description_extract)),
  ('event_id', 'string', (SELECT count(event_id) FROM description_extract)),
  ('group_id', 'bigint', (SELECT count(group_id) FROM description_extract)),
  ('group_name', 'string', (SELECT count(group_name) FROM description_extract)),
  ('category', 'string', (SELECT count(category) FROM description_extract)),
  ('status', 'string', (SELECT count(status) FROM description_extract)),
  ('description', 'string', (SELECT count(description) FROM description_extract))
) AS p("column", dtype, non_null), (SELECT count(*) AS n_rows FROM description_extract)
"""

CLASS_COUNTS_SQL = """
SELECT category, count(*) AS count FROM description_extract WHERE category IS NOT NULL
GROUP BY category ORDER BY count DESC, category
"""

CSV_ROUND_TRIP_SQL = "SELECT * FROM description_extract"
