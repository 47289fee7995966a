"""Whole batch jobs over delimited text files: parse, quarantine, compute, write.

Every job takes its input as text paths (a file, a folder or a glob, read with line numbers by
:func:`keyfold.sources.text.scan_text`) or as a ready lines DataFrame ``file, line_no, line``,
plus an output folder that must not exist yet. A job writes into that folder:

* ``staged/``: the parsed lines once, partitioned into good and quarantined parts, so the text
  is scanned and parsed a single time and the lineage is cut;
* ``quarantine/``: bad lines with file, line number, text and reason;
* ``result/``: the typed result as Parquet;
* ``lines/``: the result as formatted text lines, in the job's output order.

Each ``run_*`` function returns the result read back from ``result/``. "Last line" always means
last in (file, line_no) order, so results never depend on how files are split into tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.columns import bracketed, flatten_rows
from keyfold.operators.joins import inner_join, left_join, one_per_key
from keyfold.operators.ranking import (
    keep_top_values,
    top_n_distinct,
    top_n_rows,
    top_n_with_ties,
    totals,
)
from keyfold.operators.reports import UNKNOWN
from keyfold.plans.lines import DECIMAL_TEXT_SQL, INT32_TEXT_SQL, TRANSACTION_SCHEMA, split_sql
from keyfold.sources.delimited import (
    COMMA,
    TAB,
    TRANSACTIONS_LAYOUT,
    USERS_LAYOUT,
    Field,
    declare_required,
    header_line,
    parse_delimited,
    schema_fields,
    stage_parsed,
)
from keyfold.sources.tables import read_lines_of
from keyfold.sources.text import scan_text, write_lines
from keyfold.sources.workspace import fresh_folder

# Separator written between a total and its list in grouped result lines.
GROUP_SEPARATOR = " \t "


def _lines(spark: SparkSession, source: DataFrame | str | list[str]) -> DataFrame:
    if isinstance(source, DataFrame):
        return source.select("file", "line_no", "line")
    return scan_text(spark, source)


def _stage(parsed: DataFrame, out: str, name: str = "") -> DataFrame:
    """Write parsed lines once; write the quarantine; return the good rows."""
    suffix = f"_{name}" if name else ""
    good, bad = stage_parsed(parsed, f"{out}/staged{suffix}")
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine{suffix}")
    return good


def _finish(result: DataFrame, out: str, order: list[Column], line: str = "line") -> DataFrame:
    """Write the result table and its text lines; return the table read back, in order."""
    spark = result.sparkSession
    result.write.mode("errorifexists").parquet(f"{out}/result")
    back = spark.read.schema(result.schema).parquet(f"{out}/result")
    write_lines(back, line, f"{out}/lines", order_by=order)
    return back.orderBy(*order)


def _at() -> Column:
    """Position of a line among all input lines."""
    return F.struct("file", "line_no")


def score_lines(lines: DataFrame, keep_fields: bool = False) -> DataFrame:
    """'id,name,score' lines; bad when fewer than 3 fields or the score is not a 32-bit integer."""
    return parse_delimited(
        lines,
        COMMA,
        [Field(1, "name"), Field(2, "score", "int")],
        min_fields=3,
        keep_fields=keep_fields,
    )


def count_lines(lines: DataFrame) -> DataFrame:
    """'key,count' lines; bad when fewer than 2 fields or the count is not a 32-bit integer."""
    return parse_delimited(lines, COMMA, [Field(0, "key"), Field(1, "count", "int")], min_fields=2)


def _with_score_line(df: DataFrame, value: str, text: Column, sep: str) -> DataFrame:
    return df.withColumn("line", F.concat(F.col(value).cast("string"), F.lit(sep), text))


def run_top_scores_distinct(
    spark: SparkSession, source: DataFrame | str | list[str], out: str, n: int = 10
) -> DataFrame:
    """The ``n`` highest distinct scores of the score files, each with the name of its last
    line, written ascending as 'score---name'."""
    good = _stage(score_lines(_lines(spark, source)), out).withColumn("_at", _at())
    top = top_n_distinct(good, "score", n, pick_by="_at", payload=["name"])
    result = _with_score_line(top, "score", F.col("name"), "---").select("score", "name", "line")
    return _finish(result, out, [F.asc("score")])


def run_top_score_rows(
    spark: SparkSession, source: DataFrame | str | list[str], out: str, n: int = 10
) -> DataFrame:
    """The ``n`` highest distinct scores, each with every field of its last line, written
    ascending as 'score TAB fields'."""
    good = _stage(score_lines(_lines(spark, source), keep_fields=True), out).withColumn("_at", _at())
    top = top_n_distinct(good, "score", n, pick_by="_at", payload=["fields"])
    result = _with_score_line(
        top, "score", F.array_join("fields", ","), GROUP_SEPARATOR
    ).select("score", "fields", "line")
    return _finish(result, out, [F.asc("score")])


def run_top_score_groups(
    spark: SparkSession, source: DataFrame | str | list[str], out: str, n: int = 10
) -> DataFrame:
    """Every line at the ``n`` highest distinct scores, grouped by score: the number of lines
    and their fields concatenated in line order, written descending."""
    good = _stage(score_lines(_lines(spark, source), keep_fields=True), out)
    kept = keep_top_values(good, "score", n)
    ordered = F.sort_array(F.collect_list(F.struct("file", "line_no", "fields")))
    grouped = kept.groupBy("score").agg(
        F.count(F.lit(1)).alias("n_lines"),
        flatten_rows(F.transform(ordered, lambda x: x["fields"])).alias("fields"),
    )
    result = _with_score_line(
        grouped, "score", F.array_join("fields", ","), GROUP_SEPARATOR
    ).select("score", "n_lines", "fields", "line")
    return _finish(result, out, [F.desc("score")])


def run_top_totals_distinct(
    spark: SparkSession, source: DataFrame | str | list[str], out: str, n: int = 10
) -> DataFrame:
    """Sum counts per key over all count files; the ``n`` highest distinct totals with the
    greatest key each, written ascending as 'total--key'."""
    good = _stage(count_lines(_lines(spark, source)), out)
    top = top_n_distinct(totals(good, "key", "count"), "total", n, pick_by="key", payload=["key"])
    result = _with_score_line(top, "total", F.col("key"), "--").select("total", "key", "line")
    return _finish(result, out, [F.asc("total")])


def run_name_score_totals(
    spark: SparkSession, source: DataFrame | str | list[str], out: str, n: int = 10
) -> DataFrame:
    """Sum scores per name; every name at the ``n`` highest distinct totals, written descending
    as 'total TAB names'. Also writes, to ``distinct_lines/``, the ``n`` highest distinct totals
    with the greatest name each, ascending."""
    good = _stage(score_lines(_lines(spark, source)), out)
    sums = totals(good, "name", "score")
    grouped = top_n_with_ties(sums, "total", n, collect="name", alias="names")
    result = _with_score_line(
        grouped, "total", F.array_join("names", ","), GROUP_SEPARATOR
    ).select("total", "names", "line")
    back = _finish(result, out, [F.desc("total")])
    one_each = top_n_distinct(sums, "total", n, pick_by="name", payload=["name"])
    write_lines(
        _with_score_line(one_each, "total", F.col("name"), GROUP_SEPARATOR),
        "line",
        f"{out}/distinct_lines",
        order_by=[F.asc("total")],
    )
    return back


def run_top5_totals(
    spark: SparkSession, source: DataFrame | str | list[str], out: str, n: int = 5
) -> DataFrame:
    """Sum counts per key; the ``n`` keys with the highest totals (ties to the smaller key),
    written in rank order as 'total--key'."""
    good = _stage(count_lines(_lines(spark, source)), out)
    top = top_n_rows(totals(good, "key", "count"), [F.desc("total"), F.asc("key")], n)
    result = _with_score_line(top, "total", F.col("key"), "--").select("rank", "key", "total", "line")
    return _finish(result, out, [F.asc("rank")])


def _user_lines(lines: DataFrame) -> DataFrame:
    return parse_delimited(
        lines,
        TAB,
        [Field(0, "user_id"), Field(1, "location")],
        min_fields=2,
        header=header_line(USERS_LAYOUT),
    )


def _transaction_lines(lines: DataFrame) -> DataFrame:
    return parse_delimited(
        lines,
        TAB,
        [Field(1, "product_id"), Field(2, "user_id")],
        min_fields=3,
        header=header_line(TRANSACTIONS_LAYOUT),
    )


def run_product_location_sets(
    spark: SparkSession,
    transactions: DataFrame | str | list[str],
    users: DataFrame | str | list[str],
    out: str,
) -> DataFrame:
    """Per product, the set of its buyers' locations (each user's last users line; 'unknown'
    for a buyer without one), written as 'product, [loc1, loc2]'."""
    txns = _stage(_transaction_lines(_lines(spark, transactions)), out, "transactions")
    people = _stage(_user_lines(_lines(spark, users)), out, "users").withColumn("_at", _at())
    last = one_per_key(people, "user_id", ["location"], order_by="_at", keep="last")
    located = left_join(
        txns.select("product_id", "user_id"), last, "user_id", {"location": UNKNOWN}
    )
    pairs = located.select("product_id", "location").distinct()
    sets = pairs.groupBy("product_id").agg(F.sort_array(F.collect_list("location")).alias("locations"))
    result = sets.withColumn(
        "line", F.concat(F.col("product_id"), F.lit(", "), bracketed("locations"))
    )
    return _finish(result, out, [F.asc("product_id")]).select("product_id", "locations")


def run_product_location_counts(
    spark: SparkSession,
    transactions: DataFrame | str | list[str],
    users: DataFrame | str | list[str],
    out: str,
) -> DataFrame:
    """Per product, the number of distinct buyer locations over a fan-out join of transaction
    lines to users lines, 'unknown' counting once; written as 'product,count'."""
    txns = _stage(_transaction_lines(_lines(spark, transactions)), out, "transactions")
    people = _stage(_user_lines(_lines(spark, users)), out, "users")
    joined = left_join(
        txns.select("product_id", "user_id"),
        people.select("user_id", "location"),
        "user_id",
        {"location": UNKNOWN},
    )
    counts = joined.groupBy("product_id").agg(F.count_distinct("location").alias("n_locations"))
    result = counts.withColumn(
        "line", F.concat(F.col("product_id"), F.lit(","), F.col("n_locations").cast("string"))
    )
    return _finish(result, out, [F.asc("product_id")]).select("product_id", "n_locations")


def run_product_buyer_counts(
    spark: SparkSession,
    transactions: DataFrame | str | list[str],
    users: DataFrame | str | list[str],
    out: str,
) -> DataFrame:
    """Per product, the number of distinct buyers in the transaction lines, written as
    'product, count'. The users lines are parsed and quarantined but cannot change it."""
    txns = _stage(_transaction_lines(_lines(spark, transactions)), out, "transactions")
    _stage(_user_lines(_lines(spark, users)), out, "users")
    counts = txns.groupBy("product_id").agg(F.count_distinct("user_id").alias("n_buyers"))
    result = counts.withColumn(
        "line", F.concat(F.col("product_id"), F.lit(", "), F.col("n_buyers").cast("string"))
    )
    return _finish(result, out, [F.asc("product_id")]).select("product_id", "n_buyers")


def run_product_known_location_counts(
    spark: SparkSession,
    transactions: DataFrame | str | list[str],
    users: DataFrame | str | list[str],
    out: str,
) -> DataFrame:
    """Typed transactions (declared schema) inner-joined to users lines; per product, the
    number of distinct known buyer locations, written as 'product,count'."""
    parsed = parse_delimited(
        _lines(spark, transactions),
        TAB,
        schema_fields(TRANSACTION_SCHEMA),
        min_fields=len(TRANSACTION_SCHEMA.fields),
        header=header_line(TRANSACTIONS_LAYOUT),
    )
    typed = declare_required(_stage(parsed, out, "transactions"), TRANSACTION_SCHEMA)
    people = _stage(_user_lines(_lines(spark, users)), out, "users")
    joined = inner_join(
        typed.select("product_id", "user_id"), people.select("user_id", "location"), "user_id"
    )
    counts = joined.groupBy("product_id").agg(F.count_distinct("location").alias("n_locations"))
    result = counts.withColumn(
        "line", F.concat(F.col("product_id"), F.lit(","), F.col("n_locations").cast("string"))
    )
    return _finish(result, out, [F.asc("product_id")]).select("product_id", "n_locations")


def run_series_secondary_sort(
    spark: SparkSession, source: DataFrame | str | list[str], out: str
) -> DataFrame:
    """Per series name, its (time, value) points ascending by time, the last line winning a
    repeated time; written as one 'name,time,value' line per point, grouped by name."""
    parsed = parse_delimited(
        _lines(spark, source),
        COMMA,
        [Field(0, "name"), Field(1, "time", "int"), Field(2, "value", "int")],
        min_fields=3,
    )
    good = _stage(parsed, out).withColumn("_at", _at())
    points = good.groupBy("name", "time").agg(F.max_by(F.col("value"), F.col("_at")).alias("value"))
    points.write.mode("errorifexists").parquet(f"{out}/points")
    rows = spark.read.schema(points.schema).parquet(f"{out}/points")
    laid_out = rows.repartitionByRange("name", "time").sortWithinPartitions("name", "time")
    laid_out.select(
        F.concat_ws(",", "name", F.col("time").cast("string"), F.col("value").cast("string")).alias("value")
    ).write.mode("errorifexists").text(f"{out}/lines")
    grouped = rows.groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("time", "value"))).alias("points")
    )
    grouped.write.mode("errorifexists").parquet(f"{out}/result")
    return spark.read.schema(grouped.schema).parquet(f"{out}/result")


# Ready-made runs over a lines table: each reads the sources it needs and writes to a fresh
# folder below the shared root.


def top_scores_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_top_scores_distinct(
        spark, read_lines_of(spark, folder, "scores"), fresh_folder(spark, "top_scores_distinct_job")
    )


def top_score_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_top_score_rows(
        spark, read_lines_of(spark, folder, "scores"), fresh_folder(spark, "top_score_rows_job")
    )


def top_score_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_top_score_groups(
        spark, read_lines_of(spark, folder, "scores"), fresh_folder(spark, "top_score_groups_job")
    )


def top_totals_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_top_totals_distinct(
        spark, read_lines_of(spark, folder, "counts"), fresh_folder(spark, "top_totals_distinct_job")
    )


def name_score_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_name_score_totals(
        spark, read_lines_of(spark, folder, "scores"), fresh_folder(spark, "name_score_totals_job")
    )


def top5_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_top5_totals(
        spark, read_lines_of(spark, folder, "counts"), fresh_folder(spark, "top5_totals_job")
    )


def product_location_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_product_location_sets(
        spark,
        read_lines_of(spark, folder, "transactions"),
        read_lines_of(spark, folder, "users"),
        fresh_folder(spark, "product_location_sets_job"),
    )


def product_location_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_product_location_counts(
        spark,
        read_lines_of(spark, folder, "transactions"),
        read_lines_of(spark, folder, "users"),
        fresh_folder(spark, "product_location_counts_job"),
    )


def product_buyer_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_product_buyer_counts(
        spark,
        read_lines_of(spark, folder, "transactions"),
        read_lines_of(spark, folder, "users"),
        fresh_folder(spark, "product_buyer_counts_job"),
    )


def product_known_location_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_product_known_location_counts(
        spark,
        read_lines_of(spark, folder, "transactions"),
        read_lines_of(spark, folder, "users"),
        fresh_folder(spark, "product_known_location_counts_job"),
    )


def series_secondary_sort_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_series_secondary_sort(
        spark, read_lines_of(spark, folder, "series"), fresh_folder(spark, "series_secondary_sort_job")
    )


# DuckDB statements of the same results over the lines table ``raw_lines``.

def _good_lines_sql(source: str, sep_sql: str, checks: str) -> str:
    return f"""
  SELECT file, line_no, line, f FROM (
    SELECT file, line_no, line, {split_sql(sep_sql)} AS f FROM raw_lines WHERE source = '{source}')
  WHERE {checks}"""


_INT = "TRY_CAST(trim({0}, ' \t\r\n') AS INTEGER)"

_SCORES_SQL = f"""
good AS ({_good_lines_sql("scores", "','", "len(f) >= 3 AND " + INT32_TEXT_SQL.format("f[3]"))}),
scored AS (SELECT file, line_no, f, f[2] AS name, {_INT.format("f[3]")} AS score FROM good),
top AS (SELECT DISTINCT score FROM scored ORDER BY score DESC LIMIT 10),
last AS (
  SELECT * FROM scored WHERE score IN (SELECT score FROM top)
  QUALIFY row_number() OVER (PARTITION BY score ORDER BY file DESC, line_no DESC) = 1)"""

TOP_SCORES_DISTINCT_JOB_SQL = f"""
WITH {_SCORES_SQL}
SELECT score, name, CAST(score AS VARCHAR) || '---' || name AS line FROM last ORDER BY score
"""

TOP_SCORE_ROWS_JOB_SQL = f"""
WITH {_SCORES_SQL}
SELECT score, f AS fields, CAST(score AS VARCHAR) || ' \t ' || array_to_string(f, ',') AS line
FROM last ORDER BY score
"""

TOP_SCORE_GROUPS_JOB_SQL = f"""
WITH {_SCORES_SQL},
grouped AS (
  SELECT score, count(*) AS n_lines, flatten(list(f ORDER BY file, line_no)) AS fields
  FROM scored WHERE score IN (SELECT score FROM top) GROUP BY score)
SELECT score, n_lines, fields, CAST(score AS VARCHAR) || ' \t ' || array_to_string(fields, ',') AS line
FROM grouped ORDER BY score DESC
"""

_COUNTS_SQL = f"""
good AS ({_good_lines_sql("counts", "','", "len(f) >= 2 AND " + INT32_TEXT_SQL.format("f[2]"))}),
totals AS (SELECT f[1] AS key, CAST(sum({_INT.format("f[2]")}) AS BIGINT) AS total FROM good GROUP BY f[1])"""

TOP_TOTALS_DISTINCT_JOB_SQL = f"""
WITH {_COUNTS_SQL}
SELECT total, key, CAST(total AS VARCHAR) || '--' || key AS line FROM (
  SELECT total, max(key) AS key FROM totals GROUP BY total ORDER BY total DESC LIMIT 10)
ORDER BY total
"""

TOP5_TOTALS_JOB_SQL = f"""
WITH {_COUNTS_SQL}
SELECT CAST(row_number() OVER (ORDER BY total DESC, key) AS INTEGER) AS rank, key, total,
       CAST(total AS VARCHAR) || '--' || key AS line
FROM totals ORDER BY total DESC, key LIMIT 5
"""

NAME_SCORE_TOTALS_JOB_SQL = f"""
WITH {_SCORES_SQL},
totals AS (SELECT name, CAST(sum(score) AS BIGINT) AS total FROM scored GROUP BY name)
SELECT total, names, CAST(total AS VARCHAR) || ' \t ' || array_to_string(names, ',') AS line FROM (
  SELECT total, list(name ORDER BY name) AS names FROM totals GROUP BY total ORDER BY total DESC LIMIT 10)
ORDER BY total DESC
"""

_PEOPLE_SQL = f"""
users AS ({_good_lines_sql("users", "chr(9)", "len(f) >= 2 AND line <> 'userId' || chr(9) || 'location'")}),
people AS (SELECT file, line_no, f[1] AS user_id, f[2] AS location FROM users),
txns AS ({_good_lines_sql("transactions", "chr(9)", "len(f) >= 3 AND line <> 'transactionId' || chr(9) || 'productId' || chr(9) || 'userId' || chr(9) || 'quantity' || chr(9) || 'price'")}),
bought AS (SELECT f[2] AS product_id, f[3] AS user_id FROM txns)"""

PRODUCT_LOCATION_SETS_JOB_SQL = f"""
WITH {_PEOPLE_SQL},
last AS (SELECT user_id, location FROM people
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file DESC, line_no DESC) = 1)
SELECT b.product_id, list_sort(list_distinct(list(coalesce(l.location, 'unknown')))) AS locations
FROM bought b LEFT JOIN last l ON b.user_id = l.user_id GROUP BY b.product_id
"""

PRODUCT_LOCATION_COUNTS_JOB_SQL = f"""
WITH {_PEOPLE_SQL}
SELECT b.product_id, count(DISTINCT coalesce(p.location, 'unknown')) AS n_locations
FROM bought b LEFT JOIN people p ON b.user_id = p.user_id GROUP BY b.product_id
"""

PRODUCT_BUYER_COUNTS_JOB_SQL = f"""
WITH {_PEOPLE_SQL}
SELECT product_id, count(DISTINCT user_id) AS n_buyers FROM bought GROUP BY product_id
"""

PRODUCT_KNOWN_LOCATION_COUNTS_JOB_SQL = f"""
WITH {_PEOPLE_SQL},
typed AS ({_good_lines_sql("transactions", "chr(9)", "len(f) >= 5 AND " + INT32_TEXT_SQL.format("f[4]") + " AND " + DECIMAL_TEXT_SQL.format("f[5]"))})
SELECT t.f[2] AS product_id, count(DISTINCT p.location) AS n_locations
FROM typed t JOIN people p ON t.f[3] = p.user_id GROUP BY t.f[2]
"""

SERIES_SECONDARY_SORT_JOB_SQL = f"""
WITH good AS ({_good_lines_sql("series", "','", "len(f) >= 3 AND " + INT32_TEXT_SQL.format("f[2]") + " AND " + INT32_TEXT_SQL.format("f[3]"))}),
points AS (
  SELECT f[1] AS name, {_INT.format("f[2]")} AS time, {_INT.format("f[3]")} AS value FROM good
  QUALIFY row_number() OVER (PARTITION BY f[1], {_INT.format("f[2]")} ORDER BY file DESC, line_no DESC) = 1)
SELECT name, list({{'time': time, 'value': value}} ORDER BY time) AS points FROM points GROUP BY name
"""
