"""The cleaning job: raw exports to stored links, movies, ratings and tags."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.sources import ingest
from cinerank.sources.tables import load, register_table, store_table, write_parquet
from cinerank.session import scratch_path

SOURCES = ("links", "movies", "ratings", "tags")
LINE_TABLES = {"links": "link_lines", "movies": "movie_lines", "ratings": "rating_lines", "tags": "tag_lines"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Export lines as ``value``: a text file/folder, or a Parquet table of lines."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("value")
    return spark.read.text(path)


def run_catalog_job(spark: SparkSession, line_paths: dict[str, str], out_paths: dict[str, str],
                    rejects_path: str, table_names: dict[str, str] | None = None) -> DataFrame:
    """Ingest the four exports and store each table, replacing earlier versions.

    ``line_paths`` and ``out_paths`` map 'links', 'movies', 'ratings', 'tags'
    to input and output locations.  Header, dropped and rejected lines go to
    ``rejects_path`` (one ``source=`` folder per export) with their status and
    reason.  Returns the per-source
    line report (header / dropped / rejected / loaded), read back from what
    was stored so it always agrees with the tables.  With ``table_names``
    each stored folder is also registered under its name in the catalog.
    """
    for source in SOURCES:
        classify, columns = ingest.CLASSIFIERS[source]
        # Parse once; the loaded rows and the other lines are both written from it.
        classified = classify(read_lines(spark, line_paths[source])).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_parquet(classified.where(F.col("status") == "ok").select(*columns), out_paths[source])
            write_parquet(classified.where(F.col("status") != "ok").select("value", "status", "reason"),
                          f"{rejects_path}/source={source}")
        finally:
            classified.unpersist()
        if table_names and source in table_names:
            register_table(spark, table_names[source], out_paths[source])
    return catalog_report(spark, out_paths, rejects_path)


def catalog_report(spark: SparkSession, out_paths: dict[str, str], rejects_path: str) -> DataFrame:
    """Line counts per source from the stored tables and the rejects folder."""
    other = (spark.read.parquet(rejects_path).groupBy("source")
             .agg(F.count_if(F.col("status") == "header").alias("n_header"),
                  F.count_if(F.col("status") == "dropped").alias("n_dropped"),
                  F.count_if(F.col("status") == "rejected").alias("n_rejected")))
    loaded = reduce(DataFrame.unionByName, [
        spark.read.parquet(out_paths[s]).agg(F.lit(s).alias("source"), F.count(F.lit(1)).alias("n_loaded"))
        for s in SOURCES])
    zero = F.lit(0).cast("bigint")
    return (loaded.join(other, "source", "left")
            .select("source",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_header", "n_dropped", "n_rejected")],
                    "n_loaded")
            .withColumn("n_lines", F.col("n_header") + F.col("n_dropped") + F.col("n_rejected") + F.col("n_loaded"))
            .select("source", "n_lines", "n_header", "n_dropped", "n_rejected", "n_loaded"))


def load_catalog_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning job over the line tables into the shared folder."""
    out = scratch_path(spark, "catalog")
    line_paths = {s: f"{tables_dir}/{LINE_TABLES[s]}.parquet" for s in SOURCES}
    out_paths = {s: f"{out}/{s}" for s in SOURCES}
    return run_catalog_job(spark, line_paths, out_paths, f"{out}/rejects")


def run_ingest_job(spark: SparkSession, source: str, lines_path: str, target: str, rejects_target: str) -> DataFrame:
    """Load one export (``links``, ``movies``, ``ratings`` or ``tags``) and store its rows, replacing earlier ones.

    ``target`` and ``rejects_target`` are paths or catalog names; refused lines are stored
    with their reason. Returns the stored rows.
    """
    classify, columns = ingest.CLASSIFIERS[source]
    classified = classify(read_lines(spark, lines_path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store_table(classified.where(F.col("status") == "rejected").select("value", "reason"), rejects_target)
        return store_table(classified.where(F.col("status") == "ok").select(*columns), target)
    finally:
        classified.unpersist()


def _ingest(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    out = scratch_path(spark, source)
    return run_ingest_job(spark, source, f"{tables_dir}/{LINE_TABLES[source]}.parquet", f"{out}/rows", f"{out}/rejects")


def _lines(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    return load(spark, tables_dir, LINE_TABLES[source]).select("value")


def ingest_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "links")


def ingest_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "movies")


def ingest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "ratings")


def ingest_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "tags")


def parse_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.classify_rating_lines(_lines(spark, tables_dir, "ratings"))


def repair_tag_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag line not ending in a comma, rewritten into four fields."""
    lines = ingest.drop_incomplete(_lines(spark, tables_dir, "tags"))
    return lines.select("value", ingest.repair_tag_line(F.col("value")).alias("repaired"))


def drop_incomplete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        ingest.incomplete_report(_lines(spark, tables_dir, s), s) for s in SOURCES])


# Reference SQL (DuckDB) over the stored line tables. ------------------------------------

# Helpers spelled out as SQL text: trim of characters up to U+0020, and the
# integer and decimal forms the parsers accept.
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_INT = r"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"
_DEC = (r"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        r"THEN TRY_CAST({x} AS DOUBLE) END")


def sql_trim(x: str) -> str:
    return _TRIM.format(x=x)


def sql_int(x: str) -> str:
    return _INT.format(x=sql_trim(x))


def sql_dec(x: str) -> str:
    return _DEC.format(x=sql_trim(x))


def _header(names: list[str]) -> str:
    lowered = ", ".join(f"'{n.lower()}'" for n in names)
    return f"list_transform(string_split(value, ','), lambda x: lower({sql_trim('x')})) = [{lowered}]"


def _status(header: list[str], reason: str) -> str:
    return (f"CASE WHEN {_header(header)} THEN 'header' WHEN ends_with(value, ',') THEN 'dropped' "
            f"WHEN ({reason}) IS NOT NULL THEN 'rejected' ELSE 'ok' END")


_RATING_FIELDS = f"""
  {sql_int("f[1]")} AS u, {sql_int("f[2]")} AS m, {sql_dec("f[3]")} AS r, {sql_int("f[4]")} AS t"""
_RATING_REASON = ("CASE WHEN u IS NULL THEN 'user_id' WHEN m IS NULL THEN 'movie_id' "
                  "WHEN r IS NULL THEN 'rating' WHEN t IS NULL THEN 'ts' END")

PARSE_RATING_LINES_SQL = f"""
WITH f AS (SELECT value, string_split(value, ',') AS f FROM rating_lines),
p AS (SELECT value, {_RATING_FIELDS} FROM f),
s AS (SELECT *, {_RATING_REASON} AS why, {_status(["userId", "movieId", "rating", "timestamp"], _RATING_REASON)} AS status FROM p)
SELECT value, status, CASE WHEN status = 'rejected' THEN why END AS reason,
       CASE WHEN status = 'ok' THEN u END AS user_id, CASE WHEN status = 'ok' THEN m END AS movie_id,
       CASE WHEN status = 'ok' THEN r END AS rating, CASE WHEN status = 'ok' THEN t END AS ts
FROM s"""

INGEST_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, ts FROM ({PARSE_RATING_LINES_SQL}) WHERE status = 'ok'"""

_LINK_REASON = ("CASE WHEN a IS NULL THEN 'movie_id' WHEN b IS NULL THEN 'imdb_id' "
                "WHEN c IS NULL THEN 'tmdb_id' END")
_LINK_STATUS_SQL = f"""
WITH f AS (SELECT value, string_split(value, ',') AS f FROM link_lines),
p AS (SELECT value, {sql_int("f[1]")} AS a, {sql_int("f[2]")} AS b, {sql_int("f[3]")} AS c FROM f)
SELECT *, {_status(["movieId", "imdbId", "tmdbId"], _LINK_REASON)} AS status FROM p"""

INGEST_LINKS_SQL = f"""
SELECT a AS movie_id, b AS imdb_id, c AS tmdb_id FROM ({_LINK_STATUS_SQL}) WHERE status = 'ok'"""

# One RFC-4180 field: quoted (inner quotes doubled, padding outside allowed) or plain.
_Q = r'[\x00-\x20]*"(?:[^"]|"")*"[\x00-\x20]*'
_P = r'[^,"]*'
_FIELD = f"(?:{_Q}|{_P})"
_UNQUOTE = ("list_transform(regexp_extract_all(value, '(?:^|,)(" + _Q + "|" + _P + ")', 1), "
            "lambda x: CASE WHEN starts_with(" + sql_trim("x") + ", '\"') THEN "
            + sql_trim("replace(substr(" + sql_trim("x") + ", 2, length(" + sql_trim("x") + ") - 2), '\"\"', '\"')")
            + " ELSE " + sql_trim("x") + " END)")
_MOVIE_REASON = ("CASE WHEN NOT quoted THEN 'quote' WHEN len(f) < 3 THEN 'fields' "
                 "WHEN a IS NULL THEN 'movie_id' END")
_MOVIE_STATUS_SQL = f"""
WITH q AS (SELECT value, regexp_full_match(value, '{_FIELD}(?:,{_FIELD})*') AS quoted FROM movie_lines),
f AS (SELECT value, quoted, CASE WHEN quoted THEN {_UNQUOTE} END AS f FROM q),
p AS (SELECT value, quoted, f, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS a
      FROM f)
SELECT *, {_status(["movieId", "title", "genres"], _MOVIE_REASON)} AS status FROM p"""

INGEST_MOVIES_SQL = f"""
SELECT a AS movie_id, f[2] AS title, f[3] AS genres FROM ({_MOVIE_STATUS_SQL}) WHERE status = 'ok'"""

_TAG_PARTS = """
WITH s AS (SELECT value, string_split(value, ',') AS raw FROM tag_lines),
f AS (SELECT value, list_resize(raw, greatest(len(raw), 3), '') AS f FROM s),
parts AS (SELECT value, f[1] AS f1, f[2] AS f2, replace(array_to_string(f[3:len(f) - 1], ''), '"', '') AS mid,
                 f[len(f)] AS fn FROM f)"""
_TAG_REASON = "CASE WHEN a IS NULL THEN 'user_id' WHEN b IS NULL THEN 'movie_id' WHEN c IS NULL THEN 'ts' END"
_TAG_STATUS_SQL = f"""{_TAG_PARTS},
p AS (SELECT value, {sql_int("f1")} AS a, {sql_int("f2")} AS b, {sql_trim("mid")} AS tag, {sql_int("fn")} AS c FROM parts)
SELECT *, {_status(["userId", "movieId", "tag", "timestamp"], _TAG_REASON)} AS status FROM p"""

INGEST_TAGS_SQL = f"""
SELECT a AS user_id, b AS movie_id, tag, c AS ts FROM ({_TAG_STATUS_SQL}) WHERE status = 'ok'"""

REPAIR_TAG_LINES_SQL = f"""{_TAG_PARTS}
SELECT value, f1 || ',' || f2 || ',' || mid || ',' || fn AS repaired FROM parts WHERE NOT ends_with(value, ',')"""

DROP_INCOMPLETE_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS source, count(*) AS n_lines, count(*) FILTER (WHERE NOT ends_with(value, ',')) AS n_kept, "
    f"count(*) FILTER (WHERE ends_with(value, ',')) AS n_dropped FROM {LINE_TABLES[s]}" for s in SOURCES)


def _report(source: str, status_sql: str) -> str:
    return (f"SELECT '{source}' AS source, count(*) AS n_lines, count(*) FILTER (WHERE status = 'header') AS n_header, "
            f"count(*) FILTER (WHERE status = 'dropped') AS n_dropped, "
            f"count(*) FILTER (WHERE status = 'rejected') AS n_rejected, "
            f"count(*) FILTER (WHERE status = 'ok') AS n_loaded FROM ({status_sql})")


LOAD_CATALOG_FILES_SQL = " UNION ALL ".join([
    _report("links", _LINK_STATUS_SQL), _report("movies", _MOVIE_STATUS_SQL),
    _report("ratings", PARSE_RATING_LINES_SQL), _report("tags", _TAG_STATUS_SQL)])
