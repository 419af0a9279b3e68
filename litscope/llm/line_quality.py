"""Quality rules: text measures, and lines that many documents of a host repeat.

Everything here is DataFrame functions.  A line that more documents of a host
carry than its limit is boilerplate and goes; a document that loses most of its
text that way is depleted and rejected.

Copies of one document carry the same lines without any of them being
boilerplate.  For each line, its documents are therefore named by another line,
and only distinct names count.  The name is the longest line of a document's own
text, the lines that few documents carry, so that the lines of one notice do not
stand for each other.  Where the other shared lines outweigh the own text, both
in total and by the longest line, the document is a copy with edits, and the
longest of those lines names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.llm.columns import bind, text_key
from litscope.session import materialize, release

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
LINE_BREAK = "\n"


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and white space."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, WORD_BREAK, " "))))


def repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs at least twice; the first occurrence counts too."""
    count = F.size(words)
    grams = F.when(count < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), count - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))

    def covered(hashes: Column) -> Column:
        def starts(ordered: Column) -> Column:
            twice = F.filter(ordered, lambda e, j: (F.get(ordered, j + 1)["h"] == e["h"]) | ((j > 0) & (F.get(ordered, F.greatest(j - 1, F.lit(0)))["h"] == e["h"])))
            return F.sort_array(F.transform(twice, lambda e: e["i"]))

        def width(at: Column) -> Column:
            return F.aggregate(F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - p, F.lit(3)))),
                               F.lit(0).cast("long"), lambda total, n: total + n)

        entries = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            bind(bind(entries, starts), width))

    return bind(grams, covered)


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", whole: bool = False) -> DataFrame:
    """Per row: its measures, and hash and length of each line that holds a word; ``whole`` adds the row itself as ``document``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    document = [F.struct("*").alias("document")] if whole else []
    rows = docs.select(*document, F.col(id_col).alias("id"), F.xxhash64(host_col).alias("host"), text_key(text).alias("key"), text.alias("body"))
    has_word = lambda line: F.length(F.regexp_replace(line, WORD_BREAK, "")) > 0

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(
            (F.size(lines) - F.size(F.array_distinct(F.transform(lines, lambda x: F.xxhash64(x))))).cast("long").alias("n_dup_lines"),
            F.transform(lines, lambda x: F.struct(
                line_hash(x).alias("line"),
                F.length(x).cast("long").alias("chars"))).alias("lines"))

    words = F.array_remove(F.split("body", WORD_BREAK), "")
    lines = F.filter(F.split("body", LINE_BREAK), has_word)
    kept = ["id", "host", "key", *(["document"] if whole else [])]
    return rows.select(
        *kept, bind(words, of_words).alias("w"), bind(lines, of_lines).alias("l"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    ).select(*kept, "w.*", "n_symbols", "l.*")


def name_carriers(measures: DataFrame, common: DataFrame) -> DataFrame:
    """(host, line, document) of each common line and the distinct names of the documents that carry it."""
    lines = measures.select("row", "host", F.explode("lines.line").alias("line"))
    rows = lines.join(common, ["host", "line"]).groupBy("row").agg(F.collect_set("line").alias("common"))
    longest_first = F.sort_array(F.transform("lines", lambda x: F.struct(x["chars"].alias("chars"), x["line"].alias("line"))), asc=False)
    is_common = lambda x: F.array_contains("common", x["line"])
    chars = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    parts = (measures.join(rows, "row").select("host", "common", longest_first.alias("lines"))
             .select("host", F.filter("lines", lambda x: ~is_common(x)).alias("own"), F.filter("lines", is_common).alias("shared")))
    top = F.get("shared", F.lit(0))
    carriers = parts.select(
        "host", F.get("own", F.lit(0)).alias("own"), chars("own").alias("own_chars"), chars("shared").alias("shared_chars"), top.alias("top"),
        F.get(F.filter("shared", lambda x: x["line"] != top["line"]), F.lit(0)).alias("next"), F.explode("shared").alias("l"))
    other = F.when(F.col("l.line") == F.col("top.line"), F.col("next")).otherwise(F.col("top"))
    outweighed = (other["chars"] > F.col("own.chars")) & (F.col("shared_chars") - F.col("l.chars") > F.col("own_chars"))
    name = F.when(outweighed, other["line"]).otherwise(F.coalesce("own.line", other["line"], F.lit(0)))
    return carriers.select("host", "l.line", name.alias("document")).distinct()


def frequent_lines(measures: DataFrame, min_documents: int, share: float) -> DataFrame:
    """(host, line) of the lines that more distinct documents of the host carry than its limit.

    The limit is ``share`` of the host's documents, at least ``min_documents``.
    """
    limits = measures.groupBy("host").agg(F.greatest(F.lit(float(min_documents)), F.count("*") * share).alias("most"))

    def above_limit(carried: DataFrame) -> DataFrame:
        return (carried.groupBy("host", "line").agg(F.count("*").alias("documents"))
                .where(F.col("documents") > min_documents)
                .join(limits, "host").where(F.col("documents") > F.col("most")).select("host", "line"))

    common = above_limit(measures.select("host", F.explode(F.array_distinct("lines.line")).alias("line")))
    return above_limit(name_carriers(measures, materialize(common, "common-lines")))


def fails_base() -> Column:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  min_documents: int = 20, share: float = 0.002, min_left: float = 0.4) -> DataFrame:
    """One row per input row: measures, ``base_failed``, ``kept``, and the hashes of its frequent lines.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    windows.  ``kept`` is false for those and for documents that have less than
    ``min_left`` of their characters left without frequent lines.  A null text
    counts as empty and fails; a null host is a host of its own; repeated rows
    get equal verdicts; an empty table gives an empty result.
    """
    measures = materialize(measure_texts(docs, id_col, text_col, host_col)
                           .withColumn("row", F.monotonically_increasing_id()), "measures")
    lines = measures.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.line", "l.chars")
    lost = (lines.join(frequent_lines(measures, min_documents, share), ["host", "line"]).groupBy("row")
            .agg(F.sum("chars").alias("lost_chars"), F.collect_set("line").alias("frequent_lines")))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    base_failed = fails_base()
    left = total - F.coalesce("lost_chars", F.lit(0))
    return (measures.withColumn("total_chars", total).join(lost, "row", "left")
            .select(F.col("id").alias(id_col), "host", "key", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", base_failed.alias("base_failed"),
                    (~base_failed & (left >= min_left * total)).alias("kept"),
                    F.coalesce("frequent_lines", F.array().cast("array<bigint>")).alias("frequent_lines")))


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                        chars_col: str | None = "n_chars", min_documents: int = 20, share: float = 0.002, min_left: float = 0.4) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns, without their frequent lines.

    Texts are judged and cut where they lie; only the hosts' frequent lines travel.

    ``chars_col``, if given, gets the new length of each text that changed.
    """
    measures = materialize(measure_texts(docs, id_col, text_col, host_col).withColumn("row", F.monotonically_increasing_id()), "measures")
    known = frequent_lines(measures, min_documents, share).groupBy("host").agg(F.collect_set("line").alias("known"))
    known = materialize(known, "frequent-lines")
    release(measures)
    judged = measure_texts(docs, id_col, text_col, host_col, whole=True).join(known, "host", "left")
    chars = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    frequent = F.filter("lines", lambda x: F.array_contains("known", x["line"]))
    judged = judged.withColumn("frequent", frequent)
    left = chars("lines") - chars("frequent")
    passed = judged.where(F.when(fails_base(), F.lit(False)).otherwise(left >= min_left * chars("lines")))
    text = F.col(f"document.`{text_col}`")
    rest = F.array_join(F.filter(F.split(text, LINE_BREAK), lambda x: ~F.array_contains(F.transform("frequent", lambda f: f["line"]), line_hash(x))), LINE_BREAK)
    changed = F.size("frequent") > 0
    passed = passed.select("document", F.when(changed, rest).otherwise(text).alias("rest"), changed.alias("changed"))
    new = {text_col: F.col("rest")}
    if chars_col in docs.columns:
        new[chars_col] = F.when(F.col("changed"), F.length("rest").cast(docs.schema[chars_col].dataType)).otherwise(F.col(f"document.`{chars_col}`"))
    return passed.select(*[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])
