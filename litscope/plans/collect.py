"""Collection jobs: landed pages and API responses become paper tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.operators import authors, catalogue, cleaning
from litscope.operators import collect as co
from litscope.operators.paper_table import PaperTable
from litscope.plans import corpus
from litscope.session import materialize, scratch_dir
from litscope.sources import csv_io, html, responses
from litscope.sources.tables import read_table

SEARCH_BASE_URL = "https://scholar.example.com/scholar"
FULL_RECORD_COLUMNS = ["Title", "Abstract", "Authors", "Venue", "Publisher", "Year", "DOI"]


def query_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return co.query_list(read_table(spark, base_dir, "search_queries"))


def page_request_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return co.page_requests(query_list(spark, base_dir), SEARCH_BASE_URL, pages=50)


def html_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = read_table(spark, base_dir, "result_pages").where((F.col("http_status") == 200) & F.col("body").isNotNull())
    return html.extract_html_results(pages, "page_id", carry=["query"]).select(
        "page_id", "pos", "query", "title", "authors", "link"
    )


def search_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    resp = read_table(spark, base_dir, "serp_responses")
    return responses.search_results(resp, "response_id", carry=["query"]).select(
        "response_id", "pos", "query", "title", "authors", "link"
    )


def found_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """HTML results followed by API results, every row kept."""
    h = html_titles(spark, base_dir).select(
        F.lit("html").alias("source"), F.col("page_id").alias("source_id"), "pos", "query",
        F.col("title").alias("Title"), F.col("authors").alias("Authors"), "link",
    )
    a = search_titles(spark, base_dir).select(
        F.lit("api").alias("source"), F.col("response_id").alias("source_id"), "pos", "query",
        F.col("title").alias("Title"), F.col("authors").alias("Authors"), "link",
    )
    return h.unionByName(a)


def write_titles(titles: DataFrame, out_dir: str) -> None:
    """Overwrite the titles table (Title, Authors) as header CSV, duplicates kept."""
    csv_io.write_records(titles, out_dir, ["Title", "Authors"])


def save_titles(titles: DataFrame, out_dir: str | None) -> DataFrame:
    """Write the titles table to ``out_dir``, or to the checkpoint folder without it, and return the titles."""
    titles = materialize(titles, "found-titles")
    write_titles(titles, out_dir or scratch_dir(titles.sparkSession, "titles"))
    return titles


def collect_html_titles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Titles of all landed result pages, also written as the titles table."""
    return save_titles(html_titles(spark, base_dir), out_dir)


def collect_search_titles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Titles of all landed search responses, also written as the titles table."""
    return save_titles(search_titles(spark, base_dir), out_dir)


def collect_titles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Titles of pages and search responses, also written as the titles table."""
    return save_titles(found_titles(spark, base_dir), out_dir)


def id_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.paper_id_entries(
        read_table(spark, base_dir, "id_responses"), carry=["query", "response_id", "fetched_at"]
    )


def paper_ids_per_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return co.ids_per_query(id_entries(spark, base_dir)).select("query", "paper_id", "n_responses")


def paper_ids(spark: SparkSession, base_dir: str, limit: int = 10_000) -> DataFrame:
    return co.union_ids(co.cap_ids(co.ids_per_query(id_entries(spark, base_dir)), limit)).select(
        "paper_id", "n_queries", "first_seen"
    )


def write_table(table: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Overwrite ``out_dir``, or a new checkpoint folder without it, with the table as Parquet and return what was written."""
    folder = out_dir or scratch_dir(table.sparkSession, name)
    table.write.mode("overwrite").parquet(folder)
    return table.sparkSession.read.parquet(folder)


def collect_paper_ids(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The set of paper IDs that the searches found, written as a table."""
    return write_table(paper_ids(spark, base_dir), "paper-ids", out_dir)


def plan_metadata_batches(spark: SparkSession, base_dir: str, size: int = 100) -> DataFrame:
    return co.id_batches(paper_ids(spark, base_dir), size)


def flattened_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    resp = read_table(spark, base_dir, "metadata_responses")
    return responses.metadata_records(resp, "response_id", carry=["fetched_at"])


def collect_metadata(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full records of all landed metadata, also written as header CSV if there are any."""
    records = materialize(flattened_metadata(spark, base_dir).select("response_id", "pos", "paper_id", *co.RECORD_FIELDS), "metadata")
    write_full_records(records, out_dir or scratch_dir(spark, "full-records"))
    return records


def write_full_records(records: DataFrame, out_dir: str) -> bool:
    """Write full records (Title .. DOI) as header CSV; write nothing when there is no record."""
    renamed = records.select(*[F.col(c.lower()).alias(c) for c in FULL_RECORD_COLUMNS])
    if renamed.isEmpty():
        return False
    csv_io.write_records(renamed, out_dir, FULL_RECORD_COLUMNS)
    return True


def latest_paper_metadata(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all landed metadata into the paper table and return its rows, with the number of landed fetches of each paper.

    The table is in ``table_dir``, or new in the checkpoint folder without it.
    """
    landed = read_table(spark, base_dir, "metadata_responses")
    flat = materialize(responses.metadata_records(landed, "response_id", carry=["fetched_at", "run_id"]), "metadata")
    table = PaperTable(spark, table_dir or scratch_dir(spark, "paper-table"))
    table.merge(flat)
    fetches = flat.groupBy("paper_id").agg(F.count("*").alias("n_fetches"))
    return table.read().join(fetches, "paper_id", "left").select(
        "paper_id", *co.RECORD_FIELDS, "fetched_at", F.coalesce("n_fetches", F.lit(0)).alias("n_fetches"))


def paper_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each paper's metadata with its time of validity, written as a table."""
    return write_table(co.paper_history(flattened_metadata(spark, base_dir)), "paper-history", out_dir)


def paper_catalogue(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One entry per paper from the records of all collections, written as a table."""
    abstracts = corpus.normalize_missing(spark, base_dir).select("record_id", F.col("abstract").alias("Abstract"))
    return write_table(catalogue.merge_records(corpus.cleaned_corpus(spark, base_dir).join(abstracts, "record_id")), "catalogue", out_dir)


def enrich_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    ids = paper_ids(spark, base_dir).select("paper_id")
    papers = co.latest_papers(flattened_metadata(spark, base_dir))
    return ids.join(papers, "paper_id", "inner").select("paper_id", *co.RECORD_FIELDS)


def paper_table_merge(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge each run's metadata into a paper table twice; ``unchanged`` tells whether the second pass left a row alone.

    The table is made below ``table_dir`` (without it, in the checkpoint folder).
    """
    responses_ = read_table(spark, base_dir, "metadata_responses")
    flat = materialize(responses.metadata_records(responses_, "response_id", carry=["fetched_at", "run_id"]), "metadata")
    table = PaperTable(spark, table_dir or scratch_dir(spark, "paper-table"))
    passes = []
    for _ in range(2):
        table.merge_runs(flat)
        passes.append((table.versions() or [None])[-1])
    fields = [*co.RECORD_FIELDS, "fetched_at", "run_id"]
    before = table.read(passes[0]).select("paper_id", F.struct(*fields).alias("before"))
    after = table.read(passes[1]).select("paper_id", *fields)
    same = F.struct(*fields).eqNullSafe(F.col("before"))
    return after.join(before, "paper_id", "left").select("paper_id", *fields, same.alias("unchanged"))


def fetch_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned result pages that gave no result yet, with the number of attempts, and found papers without metadata."""
    fetched = read_table(spark, base_dir, "result_pages")
    useful = html.extract_html_results(fetched.where((F.col("http_status") == 200) & F.col("body").isNotNull()), "page_id", carry=["url"])
    attempts = fetched.groupBy("url").agg(F.count("*").alias("attempts"))
    pages = page_request_plan(spark, base_dir).select("url").distinct().join(useful.select("url").distinct(), "url", "left_anti").join(attempts, "url", "left")
    known = flattened_metadata(spark, base_dir).select("paper_id").distinct()
    papers = paper_ids_per_query(spark, base_dir).select("paper_id").distinct().join(known, "paper_id", "left_anti")
    return pages.select(F.lit("page").alias("kind"), F.col("url").alias("item"), F.coalesce("attempts", F.lit(0)).alias("attempts")).union(
        papers.select(F.lit("paper"), "paper_id", F.lit(None).cast("long")))


def author_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Papers, co-authors and active years of every author of a collected paper, each paper as last fetched."""
    flat = responses.metadata_records(read_table(spark, base_dir, "metadata_responses"), "response_id", carry=["fetched_at"], with_names=True)
    latest = flat.groupBy("paper_id").agg(F.max_by(F.struct("author_names", "year"), F.struct("fetched_at", "response_id", "pos")).alias("paper"))
    return authors.author_profiles(latest.select("paper.author_names", cleaning.year_int(F.col("paper.year")).alias("year")))


def upsert_paper_table(spark: SparkSession, flat: DataFrame, table_dir: str) -> DataFrame:
    """Merge flattened metadata rows into the paper table stored under ``table_dir``.

    The table keeps the set of fetched rows keyed by (response_id, pos);
    a merge unions the new rows into that set (a row already present is not
    added twice) and writes the result as the next numbered version, so
    merging the same input again, or batches in any order, yields the same
    paper table.  Returns the latest-fetch-wins view of the merged set.
    """
    import os

    cols = ["response_id", "pos", "paper_id", "fetched_at", *co.RECORD_FIELDS]
    versions = _versions(spark, table_dir)
    merged = flat.select(*cols)
    if versions:
        merged = spark.read.parquet(os.path.join(table_dir, versions[-1])).select(*cols).unionByName(merged)
    merged = merged.dropDuplicates(["response_id", "pos"])
    nxt = f"v{(int(versions[-1][1:]) + 1) if versions else 1:06d}"
    merged.write.mode("errorifexists").parquet(os.path.join(table_dir, nxt))
    return co.latest_papers(spark.read.parquet(os.path.join(table_dir, nxt)))


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
    done = [n for n in names if n.startswith("v") and n[1:].isdigit()
            and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{n}/_SUCCESS"))]
    return sorted(done)


# Equivalent SQL (DuckDB dialect, tables as views under their own names) stating
# what the collection jobs return, used by the tests to check them.
_WS_CHARS = "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)" \
    "||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)" \
    "||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)"

QUERY_LIST_SQL = f"""
SELECT query_id, trim(query_text, {_WS_CHARS}) AS query, origin
FROM search_queries WHERE trim(query_text, {_WS_CHARS}) <> ''
"""

PAGE_REQUEST_PLAN_SQL = f"""
WITH q AS ({QUERY_LIST_SQL})
SELECT query_id, query, page::INT AS page, (10 * page)::INT AS start,
       'https://scholar.example.com/scholar?q=' || replace(query, ' ', '+')
       || CASE WHEN page > 0 THEN '&start=' || (10 * page)::VARCHAR ELSE '' END AS url
FROM q, (SELECT unnest(range(50)) AS page)
"""

COLLECT_SEARCH_TITLES_SQL = """
WITH ok AS (
  SELECT response_id, query, body::JSON AS j FROM serp_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    AND json_type(body::JSON, '$.organic_results') = 'ARRAY'
), el AS (
  SELECT response_id, query, pos::INT AS pos, json_extract(j, '$.organic_results[' || pos || ']') AS e
  FROM ok, (SELECT unnest(range(json_array_length(j, '$.organic_results')::BIGINT)) AS pos)
)
SELECT response_id, pos, query, json_extract_string(e, '$.title') AS title,
       json_extract_string(e, '$.publication_info.summary') AS authors, json_extract_string(e, '$.link') AS link
FROM el WHERE json_type(e) = 'OBJECT'
"""

ID_ENTRIES_SQL = """
WITH ok AS (
  SELECT response_id, query, fetched_at, body::JSON AS j FROM id_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    AND json_type(body::JSON, '$.data') = 'ARRAY'
), el AS (
  SELECT response_id, query, fetched_at, json_extract(j, '$.data[' || i || ']') AS e
  FROM ok, (SELECT unnest(range(json_array_length(j, '$.data')::BIGINT)) AS i)
)
SELECT response_id, query, fetched_at, json_extract_string(e, '$.paperId') AS paper_id
FROM el WHERE json_type(e, '$.paperId') = 'VARCHAR' AND json_extract_string(e, '$.paperId') <> ''
"""

PAPER_IDS_PER_QUERY_SQL = f"""
WITH ent AS ({ID_ENTRIES_SQL})
SELECT query, paper_id, count(DISTINCT response_id) AS n_responses FROM ent GROUP BY query, paper_id
"""

COLLECT_PAPER_IDS_SQL = f"""
WITH ent AS ({ID_ENTRIES_SQL}),
per AS (SELECT query, paper_id, min(fetched_at) AS first_seen FROM ent GROUP BY query, paper_id),
capped AS (SELECT * FROM per QUALIFY row_number() OVER (PARTITION BY query ORDER BY paper_id) <= 10000)
SELECT paper_id, count(*)::INT AS n_queries, min(first_seen) AS first_seen FROM capped GROUP BY paper_id
"""

PLAN_METADATA_BATCHES_SQL = f"""
WITH ids AS ({COLLECT_PAPER_IDS_SQL}),
num AS (SELECT paper_id, (row_number() OVER (ORDER BY paper_id) - 1) AS i FROM ids)
SELECT (i // 100)::INT AS batch, list(paper_id ORDER BY paper_id) AS ids, count(*)::INT AS n
FROM num GROUP BY i // 100
"""

COLLECT_METADATA_SQL = """
WITH ok AS (
  SELECT response_id, fetched_at, body::JSON AS j FROM metadata_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
), el AS (
  SELECT response_id, fetched_at, pos::INT AS pos, json_extract(j, '$[' || pos || ']') AS e
  FROM ok, (SELECT unnest(range(json_array_length(j)::BIGINT)) AS pos)
), papers AS (
  SELECT *, json_extract(e, '$.journal') AS jn,
         (json_extract(e, '$.journal') IS NULL OR json_type(e, '$.journal') = 'NULL'
          OR (json_type(e, '$.journal') = 'OBJECT' AND len(json_keys(e, '$.journal')) = 0)) AS no_journal
  FROM el
  WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.paperId') = 'VARCHAR' AND json_extract_string(e, '$.paperId') <> ''
), f AS (
  SELECT response_id, fetched_at, pos, json_extract_string(e, '$.paperId') AS paper_id,
    CASE WHEN json_extract(e, '$.title') IS NULL THEN 'N/A' WHEN json_type(e, '$.title') = 'NULL' THEN NULL
         ELSE json_extract_string(e, '$.title') END AS title,
    CASE WHEN json_extract(e, '$.abstract') IS NULL THEN 'N/A' WHEN json_type(e, '$.abstract') = 'NULL' THEN NULL
         ELSE json_extract_string(e, '$.abstract') END AS abstract,
    coalesce(array_to_string(list_filter(
        list_transform(json_extract(e, '$.authors[*]'), lambda a: json_extract_string(a, '$.name')),
        lambda x: x IS NOT NULL), '; '), '') AS authors,
    CASE WHEN no_journal THEN 'N/A' WHEN json_extract(e, '$.journal.name') IS NULL THEN 'N/A'
         WHEN json_type(e, '$.journal.name') = 'NULL' THEN NULL ELSE json_extract_string(e, '$.journal.name') END AS journal_name,
    CASE WHEN no_journal THEN 'N/A' WHEN json_extract(e, '$.journal.publisher') IS NULL THEN 'N/A'
         WHEN json_type(e, '$.journal.publisher') = 'NULL' THEN NULL
         ELSE json_extract_string(e, '$.journal.publisher') END AS publisher,
    CASE WHEN json_type(e, '$.venue') = 'VARCHAR' AND json_extract_string(e, '$.venue') <> ''
         THEN json_extract_string(e, '$.venue') END AS venue_str,
    CASE WHEN json_extract(e, '$.year') IS NULL THEN 'N/A' WHEN json_type(e, '$.year') = 'NULL' THEN NULL
         ELSE json_extract_string(e, '$.year') END AS year,
    CASE WHEN json_extract(e, '$.externalIds') IS NULL OR json_type(e, '$.externalIds') = 'NULL'
              OR json_extract(e, '$.externalIds.DOI') IS NULL THEN 'N/A'
         WHEN json_type(e, '$.externalIds.DOI') = 'NULL' THEN NULL
         ELSE json_extract_string(e, '$.externalIds.DOI') END AS doi
  FROM papers
)
SELECT response_id, pos, paper_id, title, abstract, authors, coalesce(venue_str, journal_name) AS venue,
       publisher, year, doi
FROM f
"""

LATEST_PAPER_METADATA_SQL = f"""
WITH flat AS ({COLLECT_METADATA_SQL.replace("SELECT response_id, pos, paper_id, title", "SELECT fetched_at, response_id, pos, paper_id, title")})
SELECT paper_id, title, abstract, authors, venue, publisher, year, doi, fetched_at, n_fetches
FROM (SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn,
             count(*) OVER (PARTITION BY paper_id) AS n_fetches FROM flat)
WHERE rn = 1
"""

ENRICH_IDS_SQL = f"""
WITH ids AS ({COLLECT_PAPER_IDS_SQL}), papers AS ({LATEST_PAPER_METADATA_SQL})
SELECT p.paper_id, title, abstract, authors, venue, publisher, year, doi
FROM ids JOIN papers p ON ids.paper_id = p.paper_id
"""

PAPER_HISTORY_SQL = f"""
WITH flat AS ({COLLECT_METADATA_SQL.replace("SELECT response_id, pos, paper_id, title", "SELECT fetched_at, response_id, pos, paper_id, title")}),
states AS (SELECT * FROM flat QUALIFY row_number() OVER (PARTITION BY paper_id, fetched_at ORDER BY response_id DESC, pos DESC) = 1),
compared AS (
  SELECT *, row_number() OVER w AS nth, concat_ws(',', {", ".join(f"CASE WHEN {f} IS DISTINCT FROM lag({f}) OVER w THEN '{f}' END" for f in co.RECORD_FIELDS)}) AS differs
  FROM states WINDOW w AS (PARTITION BY paper_id ORDER BY fetched_at)
)
SELECT paper_id, (row_number() OVER v)::INT AS version, {", ".join(co.RECORD_FIELDS)}, fetched_at AS valid_from,
       lead(fetched_at) OVER v AS valid_to, CASE WHEN nth = 1 THEN '' ELSE differs END AS changed
FROM compared WHERE nth = 1 OR differs <> '' WINDOW v AS (PARTITION BY paper_id ORDER BY fetched_at)
"""
