"""Drop boilerplate: sentences and lines whose template recurs across documents.

A tree of fixed depth sorts every unit of text (a line, or a sentence of one): by its
number of tokens, then by its leading tokens, then by the constant tokens at its end.
What stands between may vary: a sixth of the tokens, so "Posted by alice to the general
forum" and "Posted by bob to the general forum" share a leaf, while units of fewer than 6
tokens must agree in all. Fields that vary by nature (numbers, dates, versions, addresses,
links) become one mark on the way, wherever they stand, so "Page 3 of 9" and "Page 4 of 9"
are one template too.

A template is boilerplate where it occurs in more distinct texts than the text around
it. Exact copies of a document count once, so they neither make its own sentences
boilerplate nor hide a passage that it shares with others. In near copies every unit
recurs as often as the document was copied; such units stay, as whole copies are the
near-duplicate step's work.

Everything here is built-in DataFrame functions. What is shuffled by template is one
64-bit leaf for each distinct unit of a distinct text, counted within each task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.corpus import stored, table

#: Units end after a line feed, and after a sentence mark with its space. They keep what ends them.
UNIT_END = r"(?<=\n)|(?<=[.!?] )"
#: Where a line's sentences part, for units without what ends them.
BETWEEN_SENTENCES = r"(?<=[.!?]) "
#: Numbers, dates, versions, addresses and links, but not a sentence mark in or after them.
FIELD = r"[^\s.!?]*[0-9@][^\s.!?]*|\w+://[^\s.!?]*"
#: Lines of fields alone; they have no constant word that could make them one template, so they keep their fields.
ONLY_FIELDS = r"(?md)^((?:[^\s0-9@:]*+(?:[0-9@]|://)\S*+[^\S\n]*+)++)$"
LEADING_TOKENS = 2
#: One token in so many may vary, right after the leading ones.
TOKENS_PER_FIELD = 6
#: A sentence of fewer words counts only as part of its line.
MIN_WORDS = 5


def words(unit: Column) -> Column:
    """Number of words, counted by single spaces."""
    return F.length(unit) - F.length(F.replace(unit, F.lit(" "), F.lit(""))) + 1


def leaves(text: Column) -> Column:
    """For each unit of a text its leaf in the tree; NULL for a blank line.

    A sentence of fewer than MIN_WORDS words has the leaf of its whole line, so it
    recurs as often as that line does, whatever the line's length.
    """
    general = F.when(text.rlike("[0-9@]|://"), F.regexp_replace(text, f"{ONLY_FIELDS}|{FIELD}", "$1<*>")).otherwise(text)

    def line_leaves(line: Column) -> Column:
        # An array of one, so that a long line is hashed once and not for each of its sentences.
        whole = F.array(F.when(F.trim(line) != "", F.xxhash64(line)))
        return F.get(F.transform(whole, lambda w: F.transform(F.split(line, BETWEEN_SENTENCES), lambda unit: leaf(unit, w))), 0)

    def leaf(unit: Column, whole: Column) -> Column:
        n = words(unit)
        constant = n - LEADING_TOKENS - F.floor(n / TOKENS_PER_FIELD).cast("int")
        leading = F.substring_index(unit, " ", LEADING_TOKENS)
        return F.when(n >= MIN_WORDS, F.xxhash64(n, leading, F.call_function("substring_index", unit, F.lit(" "), -constant))).otherwise(whole)

    return F.flatten(F.transform(F.split(general, "\n"), line_leaves))


def drop_recurring_lines(docs: DataFrame, min_documents: int = 3, count: str | None = "n_dropped") -> DataFrame:
    """``docs`` with recurring units cut out of ``text``, and the number of units cut in the column ``count``.

    A unit goes from every document where its template occurs in at least
    ``min_documents`` distinct texts and in twice as many as half of the document's own
    units do. Whole lines count whatever their length; a short sentence goes with its line,
    or if both its neighbours go. Texts without such units stay
    as they are, NULL and empty ones too; a text of boilerplate alone becomes empty.
    Rows are never dropped; rows with equal texts count as one and lose the same units.
    All columns of ``docs`` stay, but for one named like ``count``, which is replaced;
    with ``count`` None there is no such column.
    """
    # 128 bits, so that no two texts are taken for one.
    key = {"key": F.xxhash64("text"), "more": F.xxhash64(F.lit(1), "text")}
    tree = docs.where("text != ''").select(*(c.alias(k) for k, c in key.items()), leaves(F.col("text")).alias("leaves")).dropDuplicates([*key])
    # The number of units is stored: counted beside the explode, each unit would carry its whole text's leaves.
    tree = stored(tree.withColumn("size", F.size(F.array_compact("leaves"))), "leaves")
    counts = tree.select(F.explode(F.array_distinct("leaves")).alias("leaf")).where("leaf IS NOT NULL").groupBy("leaf").agg(F.count("*").alias("n"))
    placed = tree.select(*key, "size", F.posexplode("leaves").alias("at", "leaf")).where("leaf IS NOT NULL")
    found = placed.join(counts.where(F.col("n") >= min_documents), "leaf").groupBy(*key, "size").agg(F.sort_array(F.collect_set(F.struct("n", "at"))).alias("found"))
    # Half of all units, those that occur here alone included, recur at most this often.
    rank = (F.col("size") / 2).cast("int") - (F.col("size") - F.size("found"))
    usual = F.when(rank < 0, 1).otherwise(F.get("found", rank)["n"])
    recurring = F.filter("found", lambda f: f["n"] >= 2 * F.col("usual"))
    cut = found.withColumn("usual", usual).select(*key, F.transform(recurring, lambda f: f["at"]).alias("cut")).where("size(cut) > 0")
    between = F.array_intersect(F.transform("cut", lambda i: i + 1), F.transform("cut", lambda i: i - 1))
    # The caller's columns travel as one, so that their names can't clash with those here.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), *(c.alias(k) for k, c in key.items())).join(cut, [*key], "left")
    rows = rows.withColumn("units", F.when(F.col("cut").isNotNull(), F.split("doc.text", UNIT_END)))

    def part_of_line(i: Column) -> Column:
        """Whether a unit between two others is blank or a short sentence, not a line that was counted itself."""
        unit = F.get("units", i)
        line = F.endswith(F.get("units", i - 1), F.lit("\n")) & F.endswith(unit, F.lit("\n"))
        return (words(unit) < MIN_WORDS) & (~line | (F.trim(F.replace(unit, F.lit("\n"), F.lit(""))) == ""))

    rows = rows.withColumn("gone", F.array_union("cut", F.filter(between, part_of_line)))
    left = F.array_except(F.sequence(F.lit(0), F.size("units") - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("units", i)), ""))
    kept = [(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns if c != count]
    return rows.select(*kept, *([F.coalesce(F.size("gone"), F.lit(0)).alias(count)] if count else []))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` without recurring lines and passages."""
    return drop_recurring_lines(table(spark, folder, "documents").select("doc_id", "text"))
