"""Text corpus jobs: word counts, literal search and per-file statistics.

Files arrive whole, one row per file (path, content). Lines and words are cut with built-in
array expressions (:mod:`adpulse.functions.text`) and exploded inside the task that read the
file; the only shuffle is the final word aggregate, which pre-aggregates in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.text import cut_lines, split_words
from adpulse.session import new_work_dir
from adpulse.sources import tables
from adpulse.sources.files import read_whole_files


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as (path, content) rows, one per file."""
    return tables.read_table(spark, tables_dir, tables.TEXT_FILES).select("path", "content")


def corpus_lines(files: DataFrame) -> DataFrame:
    """(path, line_no, line) for every line of every file; line_no starts at 1."""
    return files.select("path", F.posexplode(cut_lines(F.col("content"))).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def words_of(files: DataFrame) -> DataFrame:
    """One row per word occurrence (column ``word``)."""
    lines = files.select(F.explode(cut_lines(F.col("content"))).alias("line"))
    return lines.select(F.explode(split_words(F.col("line"))).alias("word"))


def count_words(files: DataFrame) -> DataFrame:
    return words_of(files).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every single-space-separated word of the corpus (case and punctuation kept)."""
    return count_words(corpus(spark, tables_dir))


def count_words_in_folder(spark: SparkSession, path: str) -> DataFrame:
    """Word counts of every text file below a corpus folder, each file read whole."""
    return count_words(read_whole_files(spark, path))


def grep_lines(spark: SparkSession, tables_dir: str, query: str = "hello") -> DataFrame:
    """Lines containing ``query`` as a literal, case-sensitive substring, with file and line number."""
    return corpus_lines(corpus(spark, tables_dir)).where(F.col("line").contains(query))


def whole_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: line count (as word_count cuts lines), code points and UTF-8 bytes."""
    content = F.col("content")
    newlines = F.length(content) - F.length(F.regexp_replace(content, "\n", ""))
    unterminated = F.when((F.length(content) > 0) & ~content.endswith("\n"), F.lit(1)).otherwise(F.lit(0))
    return corpus(spark, tables_dir).select(
        "path",
        (newlines + unterminated).cast("bigint").alias("n_lines"),
        F.char_length(content).cast("bigint").alias("n_chars"),
        F.octet_length(content).cast("bigint").alias("n_bytes"),
    )


def search_index(files: DataFrame, out_dir: str) -> DataFrame:
    """Which files hold a word, and how often: (word, path, n, files), without the empty word.

    The index is written to ``out_dir`` sorted by word, so that a filter on one word reads only the
    few row groups whose range holds it. A word that most files hold is spread over several parts.
    """
    lines = files.select("path", F.explode(cut_lines(F.col("content"))).alias("line"))
    words = lines.select("path", F.explode(split_words(F.col("line"))).alias("word")).where("word != ''")
    counts = words.groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    index = counts.join(holding, "word").select("word", "path", "n", "files")
    index.repartitionByRange("word", "path").sortWithinPartitions("word", "path").write.mode("overwrite").parquet(out_dir)
    return files.sparkSession.read.parquet(out_dir)


def corpus_search_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The search index of the corpus table."""
    return search_index(corpus(spark, tables_dir), out_dir or new_work_dir(spark, "corpus_search_index"))


def index_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The search index of all text files below a folder, each read whole; ``path`` is the file's address."""
    return search_index(read_whole_files(spark, folder), out_dir)


_LINES_SQL = """
file_lines AS (
    SELECT path, unnest(CASE WHEN content = '' THEN []
                             WHEN suffix(content, chr(10)) THEN string_split_regex(content, '\\r?\\n')[:-2]
                             ELSE string_split_regex(content, '\\r?\\n') END) AS line
    FROM text_files
)"""

WORD_COUNT_SQL = f"""WITH {_LINES_SQL},
words AS (
    SELECT unnest(CASE WHEN line = '' THEN ['']
                       WHEN regexp_replace(line, ' +$', '') = '' THEN []
                       ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS word
    FROM file_lines
)
SELECT word, count(*) AS n FROM words GROUP BY word"""

CORPUS_SEARCH_INDEX_SQL = f"""WITH {_LINES_SQL},
words AS (SELECT path, unnest(string_split(regexp_replace(line, ' +$', ''), ' ')) AS word FROM file_lines),
counts AS (SELECT word, path, count(*) AS n FROM words WHERE word <> '' GROUP BY ALL)
SELECT word, path, n, count(*) OVER (PARTITION BY word) AS files FROM counts"""

GREP_LINES_SQL = """WITH numbered AS (
    SELECT path, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM (
        SELECT path, CASE WHEN content = '' THEN []
                          WHEN suffix(content, chr(10)) THEN string_split_regex(content, '\\r?\\n')[:-2]
                          ELSE string_split_regex(content, '\\r?\\n') END AS parts
        FROM text_files)
)
SELECT path, CAST(line_no AS BIGINT) AS line_no, line FROM numbered WHERE contains(line, 'hello')"""

WHOLE_FILE_STATS_SQL = """
SELECT path,
       CAST(length(content) - length(replace(content, chr(10), ''))
            + CASE WHEN length(content) > 0 AND NOT suffix(content, chr(10)) THEN 1 ELSE 0 END AS BIGINT) AS n_lines,
       CAST(length(content) AS BIGINT) AS n_chars, CAST(octet_length(encode(content)) AS BIGINT) AS n_bytes
FROM text_files"""

STREAM_RUNNING_WORD_COUNT_SQL = WORD_COUNT_SQL
