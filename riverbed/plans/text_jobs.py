"""Jobs over ``text_lines``: tokenising, word counts, log-line filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import WHITESPACE_CLASS, upper_full
from riverbed.functions.time import floor_timestamp
from riverbed.operators import records, text
from riverbed.operators.sketches import approx_distinct
from riverbed.operators.time_windows import windowed
from riverbed.sources.tables import read_table

# DuckDB tokens of text_lines by the whitespace rule: an empty line gives one
# empty token; trailing whitespace is dropped; the rest is cut at each run.
TOKENS_SQL = r"""
WITH prepared AS (
  SELECT line_id, source, arrival_ts, line,
         regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS stripped
  FROM text_lines
), arrays AS (
  SELECT line_id, source, arrival_ts,
         CASE WHEN line = '' THEN ['']
              WHEN stripped = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(stripped, '[ \t\n\x0B\f\r]+') END AS toks
  FROM prepared
)
SELECT line_id, source, arrival_ts, unnest(toks) AS word,
       CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos
FROM arrays
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest count of every word over all lines (batch form of the streaming
    word count; see ``riverbed.streaming.word_count``)."""
    tokens = text.tokenize(_lines(spark, data_dir).select("line"))
    return text.count_words(tokens)


STREAMING_WORD_COUNT_SQL = f"""
WITH t AS ({TOKENS_SQL})
SELECT word, count(*)::BIGINT AS cnt FROM t GROUP BY word
"""


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update of the running word count: per token occurrence, the
    number of occurrences of that word so far in (line_id, pos) order."""
    tokens = text.tokenize(_lines(spark, data_dir), keep=["line_id"])
    out = text.word_count_changelog(tokens)
    return out.select("line_id", "pos", "word", "n")


WORD_COUNT_CHANGELOG_SQL = f"""
WITH t AS ({TOKENS_SQL})
SELECT line_id, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos)::BIGINT AS n
FROM t
"""


def error_line_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over log lines that start with ``ERROR`` (case-sensitive)."""
    lines = records.filter_prefix(_lines(spark, data_dir), "line", "ERROR")
    return text.count_words(text.tokenize(lines.select("line")))


ERROR_LINE_WORD_COUNT_SQL = f"""
WITH t AS ({TOKENS_SQL.replace('FROM text_lines', "FROM text_lines WHERE starts_with(line, 'ERROR')")})
SELECT word, count(*)::BIGINT AS cnt FROM t GROUP BY word
"""


def error_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the tokens, from any line, that start with ``ERROR``."""
    tokens = text.tokenize(_lines(spark, data_dir).select("line"))
    return text.count_words(tokens.where(F.col("word").startswith("ERROR")))


ERROR_TOKEN_COUNT_SQL = f"""
WITH t AS ({TOKENS_SQL})
SELECT word, count(*)::BIGINT AS cnt FROM t WHERE starts_with(word, 'ERROR') GROUP BY word
"""


def word_count_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts where redelivered lines (same ``line_id``) count once."""
    lines = _lines(spark, data_dir).dropDuplicates(["line_id"])
    return text.count_words(text.tokenize(lines.select("line")))


WORD_COUNT_EXACTLY_ONCE_SQL = f"""
WITH t AS ({TOKENS_SQL.replace('FROM text_lines', 'FROM (SELECT DISTINCT * FROM text_lines)')})
SELECT word, count(*)::BIGINT AS cnt FROM t GROUP BY word
"""


def tokens_with_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token, carrying its line's id, source and arrival time."""
    tokens = text.tokenize(_lines(spark, data_dir), keep=["line_id", "source", "arrival_ts"],
                           token="token")
    return tokens.select("line_id", "source", "arrival_ts", "pos", "token")


TOKENS_WITH_ARRIVAL_TIME_SQL = f"""
WITH t AS ({TOKENS_SQL})
SELECT line_id, source, arrival_ts, pos, word AS token FROM t
"""


def flatmap_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma-separated field; trailing empty fields dropped."""
    return text.fields(_lines(spark, data_dir), keep=["line_id"]).select("line_id", "pos", "field")


FLATMAP_DELIMITER_SQL = r"""
WITH prepared AS (
  SELECT line_id, line, regexp_replace(line, ',+$', '') AS stripped FROM text_lines
), arrays AS (
  SELECT line_id,
         CASE WHEN line = '' THEN ['']
              WHEN stripped = '' THEN []::VARCHAR[]
              ELSE string_split(stripped, ',') END AS f
  FROM prepared
)
SELECT line_id, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS field FROM arrays
"""


def filter_exclude_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not start with lower-case ``error``."""
    return records.filter_prefix(_lines(spark, data_dir), "line", "error", keep=False)


FILTER_EXCLUDE_PREFIX_SQL = """
SELECT line_id, source, arrival_ts, line FROM text_lines WHERE NOT starts_with(line, 'error')
"""


def filter_keep_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that start with ``ERROR``."""
    return records.filter_prefix(_lines(spark, data_dir), "line", "ERROR", keep=True)


FILTER_KEEP_PREFIX_SQL = """
SELECT line_id, source, arrival_ts, line FROM text_lines WHERE starts_with(line, 'ERROR')
"""


def error_lines_per_source_window(spark: SparkSession, data_dir: str,
                                  size_s: float = 10) -> DataFrame:
    """``ERROR`` lines per source file per 10-second arrival window."""
    lines = records.filter_prefix(_lines(spark, data_dir), "line", "ERROR")
    return windowed(lines, "arrival_ts", size_s, keys=["source"],
                    aggs=[F.count(F.lit(1)).alias("lines")])


ERROR_LINES_PER_SOURCE_WINDOW_SQL = """
SELECT source,
       make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000 + 10000000) AS window_end,
       count(*)::BIGINT AS lines
FROM text_lines WHERE starts_with(line, 'ERROR')
GROUP BY ALL
"""


def approx_distinct_words_hourly(spark: SparkSession, data_dir: str, method: str = "exact",
                                 rsd: float = 0.01) -> DataFrame:
    """Distinct words per hour of arrival.

    ``exact`` (default) deduplicates (hour, word) pairs in one shuffle and
    counts them, which is exact and spreads the work by word.  ``sketch``
    uses HyperLogLog++ with relative error ``rsd`` and bounded memory per
    hour; on hours with only a few dozen words a single register collision
    can already move it by more than 5%, so it is not the default.
    """
    tokens = text.tokenize(_lines(spark, data_dir), keep=["arrival_ts"])
    if method == "sketch":
        out = windowed(tokens, "arrival_ts", 3600, aggs=[approx_distinct("word", rsd).alias("d")])
    elif method == "exact":
        hourly = tokens.select(floor_timestamp("arrival_ts", 3600).alias("h"), "word").distinct()
        out = hourly.groupBy("h").agg(F.count(F.lit(1)).alias("d")).select(
            F.col("h").alias("window_start"),
            (F.col("h") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "d")
    else:
        raise ValueError("method must be exact or sketch")
    return out.select("window_start", "window_end", F.col("d").cast("double").alias("distinct_est"))


def text_sink_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased lines, the rows the text-folder sink writes
    (``riverbed.streaming.sinks.write_text_files``)."""
    lines = _lines(spark, data_dir)
    return lines.select("line_id", upper_full("line").alias("line_upper"))


def topic_filter_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records forwarded to the output topic: every line not starting with
    ``error``, the line as value (``riverbed.streaming.sinks.to_topic_records``
    adds the empty key)."""
    kept = records.filter_prefix(_lines(spark, data_dir), "line", "error", keep=False)
    return kept.select("line_id", F.col("line").alias("value"))


TOPIC_FILTER_FORWARD_SQL = """
SELECT line_id, line AS value FROM text_lines WHERE NOT starts_with(line, 'error')
"""


def partition_print_sink(spark: SparkSession, data_dir: str, writers: int = 4) -> DataFrame:
    """Rows the per-partition print sink emits: ``<partition> > <LINE>``, the
    partition being the writer task that handled the line."""
    lines = _lines(spark, data_dir).repartition(writers)
    pid = F.spark_partition_id()
    return lines.select("line_id", pid.alias("partition_id"),
                        F.concat(pid.cast("string"), F.lit(" > "), upper_full("line")).alias("out_line"))


def kv_word_count_upsert(spark: SparkSession, data_dir: str,
                         hash_name: str = "word_totals") -> DataFrame:
    """The key-value store after upserting each word's count into one hash;
    other fields and hashes are left as they were."""
    counts = streaming_word_count(spark, data_dir)
    store = read_table(spark, data_dir, "kv_hash").select("hash_name", "field", "value")
    from riverbed.streaming.sinks import upsert_hash_fields
    return upsert_hash_fields(store, counts.select(F.col("word").alias("field"),
                                                   F.col("cnt").cast("string").alias("value")),
                              hash_name)


KV_WORD_COUNT_UPSERT_SQL = f"""
WITH t AS ({TOKENS_SQL}), c AS (SELECT word, count(*)::BIGINT AS cnt FROM t GROUP BY word)
SELECT coalesce(s.hash_name, 'word_totals') AS hash_name, coalesce(s.field, c.word) AS field,
       coalesce(CAST(c.cnt AS VARCHAR), s.value) AS value
FROM (SELECT * FROM kv_hash WHERE hash_name = 'word_totals') s FULL OUTER JOIN c ON s.field = c.word
UNION ALL
SELECT hash_name, field, value FROM kv_hash WHERE hash_name <> 'word_totals'
"""


def connect_comap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two differently typed inputs mapped to one text stream, one function per
    side: amounts to decimal text, lines upper-cased."""
    sales = read_table(spark, data_dir, "regional_sales")
    lines = _lines(spark, data_dir)
    left = sales.select(F.lit(1).alias("side"), F.col("sale_id").alias("id"),
                        F.col("amount").cast("string").alias("value"))
    right = lines.select(F.lit(2).alias("side"), F.col("line_id").alias("id"),
                         upper_full("line").alias("value"))
    return left.unionByName(right)


def error_line_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of ERROR lines, with how much more often such lines hold them than others."""
    lines = read_table(spark, data_dir, "text_lines").select("line_id", "line").dropDuplicates(["line_id"])
    lines = lines.select(F.startswith("line", F.lit("ERROR")).alias("error"), "line")
    errors, others = (lines.where(F.col("error") == is_error).agg(F.count("*")).scalar() for is_error in (True, False))
    words = lines.select("error", F.explode(F.array_distinct(F.split("line", WHITESPACE_CLASS + "+"))).alias("word")).where("word <> ''")
    held = words.groupBy("word").agg(F.count_if("error").alias("error_lines"), F.count_if(~F.col("error")).alias("other_lines"))
    lift = F.try_divide(F.try_divide("error_lines", errors), F.try_divide("other_lines", others))
    return held.where("error_lines > 0").select("word", "error_lines", "other_lines", lift.alias("lift"))


ERROR_LINE_MARKERS_SQL = r"""
WITH l AS (SELECT DISTINCT line_id, line, starts_with(line, 'ERROR') AS error FROM text_lines),
w AS (SELECT DISTINCT line_id, error, unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+')) AS word FROM l),
h AS (SELECT word, count(*) FILTER (WHERE error) AS error_lines, count(*) FILTER (WHERE NOT error) AS other_lines FROM w WHERE word <> '' GROUP BY word)
SELECT word, error_lines, other_lines, CASE WHEN other_lines > 0 THEN (error_lines / (SELECT count(*) FROM l WHERE error))
       / (other_lines / (SELECT count(*) FROM l WHERE NOT error)) END AS lift
FROM h WHERE error_lines > 0
"""
