"""Document quality rules with cross-document line frequency.

Lines that very many documents of one host share are boilerplate (menus,
notices). Each line is normalised and hashed, the documents holding it are
counted per host, lines above the limit are removed, and documents that lose
most of their words this way are rejected. Four repetition and symbol counts
of each text are kept beside the verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlour.llm.columns import WHITE_SPACE, let, total, words

SYMBOLS = r"[#*$%&|<>]"
RUN = 5
SALTS = 16


def _sizes(text: Column) -> Column:
    symbols = F.size(F.split(text, SYMBOLS, -1)) - 1
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        _repeated(w).cast("long").alias("n_repeat_words")))


def _repeated(w: Column) -> Column:
    """Words covered by runs of five words that occur twice or more."""
    hashes = F.transform(w, lambda x: F.xxhash64(x))
    runs = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - RUN),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(RUN)])))
    covered = let(runs, lambda r: F.when(
        F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long")).otherwise(_covered(r)))
    return F.when(F.size(w) < RUN, F.lit(0).cast("long")).otherwise(covered)


def _covered(runs: Column) -> Column:
    placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = let(placed, lambda s: F.transform(
        F.filter(F.transform(s, lambda x, k: F.struct(
            x["i"].alias("i"),
            (F.get(s, k - 1)["h"].eqNullSafe(x["h"])
             | F.get(s, k + 1)["h"].eqNullSafe(x["h"])).alias("twice"))),
            lambda x: x["twice"]),
        lambda x: x["i"]))
    return let(F.sort_array(twice), lambda p: total(
        F.transform(p, lambda at, k: F.least(
            F.lit(RUN), F.coalesce(F.get(p, k + 1) - at, F.lit(RUN)))),
        lambda n: n))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x09-\x0D\x20]"))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, WHITE_SPACE, " "))))


def quality_rules(docs: DataFrame, text: str = "text", host: str = "source",
                  doc_id: str = "doc_id", min_docs: int = 20, min_left: float = 0.3,
                  min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Judge every document; returns one row per input row.

    Columns: the document id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``boilerplate_words``,
    ``clean_text`` (the text without boilerplate lines), ``base_failed``
    (under ``min_words`` words, or more than ``max_repeat_percent`` percent
    of the words in repeated five-word runs) and ``kept``.

    A line is boilerplate when more than ``min_docs`` different documents of
    its host hold it, however many documents the host has. A document is
    depleted, and not kept, when less than ``min_left`` of its words remain.

    Null and empty texts have no words and fail. Rows without a host form one
    host. Repeated rows count as documents of their own and get equal
    results. An empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("_host"),
                       F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = rows.withColumn("_row", F.xxhash64("doc_id", "_host", "_text"))

    # One entry for each different line of a document, with the words it
    # holds there; nothing but hashes and counts is shuffled. Equal rows share
    # an entry, and the first of a row's equal lines tells how many they are.
    placed = let(F.sort_array(F.transform(
        _lines(F.col("_text")),
        lambda x: F.struct(_line_key(x).alias("line"), F.size(words(x)).alias("n")))),
        lambda s: F.transform(s, lambda x, k: F.struct(
            x["line"].alias("line"), x["n"].alias("n"),
            (~F.get(s, k - 1)["line"].eqNullSafe(x["line"])).cast("int").alias("first"))))
    lines = rows.select("_host", "_row", F.explode(placed).alias("x")) \
        .select("_host", "_row", "x.line", "x.n", "x.first")
    held = lines.groupBy("_host", "_row", "line").agg(
        (F.sum("n") / F.sum("first")).cast("long").alias("n"), F.sum("first").alias("rows"))
    frequent = held.groupBy("_host", "line").agg(F.sum("rows").alias("docs")) \
        .filter(F.col("docs") > min_docs) \
        .select(F.col("_host").alias("f_host"), F.col("line").alias("f_line"),
                F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("f_salt"))
    # A frequent line may stand in a third of all documents: its rows are
    # spread over salts before they meet the frequent lines.
    removed = held.join(frequent, (F.pmod("_row", F.lit(SALTS)) == F.col("f_salt"))
                        & (F.col("line") == F.col("f_line"))
                        & F.col("_host").eqNullSafe(F.col("f_host"))) \
        .groupBy(F.col("_row").alias("r_row")) \
        .agg(F.sum("n").alias("r_words"), F.collect_set("line").alias("r_lines"))

    t = F.col("_text")
    judged = rows.select("doc_id", "_row", "_text", _sizes(t).alias("s"),
                         let(_lines(t), lambda x: F.size(x) - F.size(F.array_distinct(x)))
                         .cast("long").alias("n_dup_lines"))
    joined = judged.join(removed, F.col("_row") == F.col("r_row"), "left")
    n = F.col("n_words")
    clean = F.when(F.col("r_lines").isNull(), t).otherwise(F.array_join(F.filter(
        F.split(t, "\n", -1),
        lambda x: ~F.array_contains(F.col("r_lines"), _line_key(x))), "\n"))
    return joined.select(
        "doc_id", "s.n_words", "s.word_chars", "s.n_symbols", "n_dup_lines", "s.n_repeat_words",
        F.coalesce("r_words", F.lit(0)).cast("long").alias("boilerplate_words"),
        clean.alias("clean_text")) \
        .withColumn("base_failed", (n < min_words)
                    | (100 * F.col("n_repeat_words") > max_repeat_percent * n)) \
        .withColumn("kept", ~F.col("base_failed")
                    & (n - F.col("boilerplate_words") >= min_left * n))
