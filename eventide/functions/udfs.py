"""User-defined functions: the sample functions as native Columns, and
registration of user logic for SQL.

The native forms (``length_tag``, ``genre_scores``, ``weighted_avg``) run in
codegen. ``register_sql_functions`` exposes them to ``spark.sql`` by name; a
user's own Python logic goes through ``register_pandas_udf`` so it runs on
Arrow batches rather than row by row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def weighted_avg(weight: Column, value: Column) -> Column:
    """``sum(weight * value) / sum(weight)`` in 64-bit integers, 0.0 for zero weight."""
    num = F.sum(weight.cast("bigint") * value.cast("bigint"))
    den = F.sum(weight.cast("bigint"))
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def register_sql_functions(spark: SparkSession) -> None:
    """Make the sample functions callable from SQL as temporary functions.

    ``length_tag(s)``: ``s`` + ``--`` + its length; ``genre_scores(types)``: the
    valid ``genre:score`` pairs as an array of structs. Spark takes no SQL function
    inside ``inline``, so select the array in a subquery and expand it outside.
    """
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION length_tag(s STRING) RETURNS STRING "
              "RETURN concat(s, '--', CAST(char_length(s) AS STRING))")
    spark.sql(r"""CREATE OR REPLACE TEMPORARY FUNCTION genre_scores(types STRING)
        RETURNS ARRAY<STRUCT<genre: STRING, score: INT>>
        RETURN transform(
          filter(transform(split(coalesce(types, ''), '_', -1),
                           p -> named_struct('g', trim(get(split(p, ':', -1), 0)),
                                             's', CASE WHEN get(split(p, ':', -1), 1) RLIKE '^\\s*[+-]?[0-9]+\\s*$'
                                                       THEN try_cast(get(split(p, ':', -1), 1) AS INT) END,
                                             'n', size(split(p, ':', -1)))),
                 x -> x.n = 2 AND x.s IS NOT NULL),
          x -> named_struct('genre', x.g, 'score', x.s))""")


def register_pandas_udf(spark: SparkSession, name: str, fn: Callable, return_type: str):
    """Register a vectorised (pandas Series to Series) Python function for SQL."""
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def register_table_function(spark: SparkSession, name: str, fn: Callable, returns: str) -> None:
    """Register a user's function of one value that returns a row (a tuple) or None, as a table function for SQL.

    It is called in a lateral join, once per row; Arrow carries the rows to it in batches.
    """
    class Rows:
        def eval(self, value):
            row = fn(value)
            if row is not None:
                yield row

    spark.udtf.register(name, F.udtf(Rows, returnType=returns))


def expand(df: DataFrame, function: str, column: str, keep_all: bool = False) -> DataFrame:
    """Join each row to what the registered table ``function`` returns for ``column``.

    Rows for which it returns nothing drop out, or stay with nulls if ``keep_all`` is set.
    """
    join = "LEFT JOIN" if keep_all else "JOIN"
    return df.sparkSession.sql(f"SELECT * FROM {{rows}} AS r {join} LATERAL {function}(r.`{column}`) ON TRUE", rows=df)
