"""Jobs over the movie catalogue: packed genre scores and CSV round trips.

``types`` packs ``genre:score`` pairs joined by ``_`` (``drama:8_comedy:7``).
The table function that unpacks it is a Column expression (``split``,
``transform``, ``filter``), so the expansion runs in codegen and is joined
laterally with ``explode`` / ``explode_outer``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.feeds import read_table

_SCORE = r"^\s*[+-]?[0-9]+\s*$"


def genre_scores(types: Column) -> Column:
    """Array of ``struct(genre, score)`` for the valid pairs of a packed list.

    A pair is valid with exactly one ``:`` and an integer after it; the genre is
    the part before it with surrounding spaces removed, case kept.
    """
    pairs = F.split(F.coalesce(types, F.lit("")), "_", -1)
    parsed = F.transform(pairs, lambda p: F.struct(
        F.trim(F.get(F.split(p, ":", -1), 0)).alias("genre"),
        F.when(F.get(F.split(p, ":", -1), 1).rlike(_SCORE),
               F.get(F.split(p, ":", -1), 1).try_cast("int")).alias("score"),
        F.size(F.split(p, ":", -1)).alias("_n")))
    valid = F.filter(parsed, lambda s: (s["_n"] == 2) & s["score"].isNotNull())
    return F.transform(valid, lambda s: F.struct(s["genre"].alias("genre"),
                                                 s["score"].alias("score")))


def expand_genres(movies: DataFrame, keep_empty: bool) -> DataFrame:
    """One row per valid pair; with ``keep_empty`` a movie without one keeps a null row."""
    ex = F.explode_outer if keep_empty else F.explode
    return (movies.select("movie_id", "name", ex(genre_scores(F.col("types"))).alias("_g"))
            .select("movie_id", "name", F.col("_g.genre").alias("genre"),
                    F.col("_g.score").alias("score")))


GENRE_PAIRS_CTES = r"""
mp AS (SELECT movie_id, name, unnest(string_split(coalesce(types, ''), '_')) AS pr
       FROM movie_scores),
mv AS (SELECT movie_id, name, trim(string_split(pr, ':')[1]) AS genre,
              TRY_CAST(trim(string_split(pr, ':')[2]) AS INTEGER) AS score
       FROM mp WHERE len(string_split(pr, ':')) = 2
         AND regexp_full_match(string_split(pr, ':')[2], '\s*[+-]?[0-9]+\s*')
         AND TRY_CAST(trim(string_split(pr, ':')[2]) AS INTEGER) IS NOT NULL)
"""


def movie_genre_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie joined to its valid genre pairs; movies without one drop out."""
    return expand_genres(read_table(spark, data_dir, "movie_scores"), keep_empty=False)


MOVIE_GENRE_INNER_SQL = "WITH " + GENRE_PAIRS_CTES + """
SELECT movie_id, name, genre, score FROM mv
"""


def movie_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every movie's pairs (keeping movies without valid pairs), write the
    rows to a table and read it back."""
    from eventide.session import work_dir
    out = work_dir(spark, "movie-genres") + "/genres"
    expand_genres(read_table(spark, data_dir, "movie_scores"), keep_empty=True) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


MOVIE_GENRE_JOB_SQL = "WITH " + GENRE_PAIRS_CTES + """
SELECT movie_id, name, genre, score FROM mv
UNION ALL
SELECT movie_id, name, NULL, NULL FROM movie_scores m
WHERE NOT EXISTS (SELECT 1 FROM mv WHERE mv.movie_id = m.movie_id)
"""


# RFC 4180 style: quote fields that need it and double embedded quotes; null has
# a mark of its own, so empty text stays text; surrounding spaces are kept as written.
CSV_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "nullValue": "\u0001", "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}

MOVIE_SCHEMA = "movie_id BIGINT, name STRING, types STRING"


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as headerless CSV files."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless CSV files with an explicit schema (no inference)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue="").csv(path)


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movies as headerless CSV and read them back with the declared schema."""
    from eventide.session import work_dir
    out = work_dir(spark, "csv") + "/movies"
    write_csv(read_table(spark, data_dir, "movie_scores").select("movie_id", "name", "types"), out)
    return read_csv(spark, out, MOVIE_SCHEMA).withColumn("types", F.nullif("types", F.lit("")))


CSV_ROUNDTRIP_SQL = """
SELECT movie_id, name, nullif(types, '') AS types FROM movie_scores
"""


def sql_genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre report written in SQL that calls the registered functions by name."""
    from eventide.functions.udfs import register_sql_functions
    register_sql_functions(spark)
    read_table(spark, data_dir, "movie_scores").createOrReplaceTempView("scored_movies")
    return spark.sql("""
        SELECT genre, length_tag(genre) AS label, count(DISTINCT movie_id) AS n_movies,
               count(*) AS n_scores, avg(score) AS avg_score
        FROM (SELECT movie_id, genre_scores(types) AS pairs FROM scored_movies)
        LATERAL VIEW inline(pairs) p AS genre, score
        GROUP BY genre""")


SQL_GENRE_REPORT_SQL = "WITH " + GENRE_PAIRS_CTES + """
SELECT genre, genre || '--' || length(genre) AS label, count(DISTINCT movie_id) AS n_movies,
       count(*) AS n_scores, avg(score) AS avg_score
FROM mv GROUP BY 1
"""
