"""Dropping passages that recur across texts, also when their variable fields differ.

A passage is a sentence, or several in a row where single ones are too short.
Passages are sorted into a tree of fixed depth: by their number of words, then by
their leading and last two words, with numbers and the like taken as variable. A leaf
holds any number of templates. A word is variable if it holds a digit, or if many
different ones stand in its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import stored, table

VARIABLE = "<*>"
LAST_WORDS = 2
#: Smaller tables are sent to every task, so that texts and passages stay where they are read.
BROADCAST_BYTES = 32 << 20

#: The space after a sentence's full stop, exclamation or question mark, which a quote or bracket may follow.
SENTENCE_END = r""" (?<=[.!?]["')]{0,1} )"""


def _fixed(text: Column) -> Column:
    """The text with every word that holds a digit taken as variable."""
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, r"(?<!\S)[^\s0-9]*+[0-9]\S*", VARIABLE)).otherwise(text)


def _word_count(text: Column) -> Column:
    """How many words single spaces make of a text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit(""))) + 1


def _pieces(text: Column) -> Column:
    """The sentences of all lines in order, each with the number of its line."""

    def of_line(line: Column, number: Column) -> Column:
        return F.transform(F.split(line, SENTENCE_END), lambda piece: F.struct(number.alias("line"), piece.alias("text")))

    return F.flatten(F.transform(F.split(text, "\n"), of_line))


def _sentences(text: Column) -> Column:
    """The text's sentences that aren't blank, each with its number of words and its place."""

    def described(piece: Column, place: Column) -> Column:
        plain = F.trim(piece.text)
        return F.struct(plain.alias("text"), _word_count(plain).alias("words"), place.alias("place"))

    return F.filter(F.transform(_pieces(text), described), lambda sentence: sentence.text != "")


def _spans(words: Column, least_words: int) -> Column:
    """Which sentences make a passage, from the words that each has: first * least_words + how many more.

    One of enough words is a passage; a shorter one makes one with those after it, and one
    with those before it, that it takes. Each has a word at least, so fewer than least_words follow.
    """

    def others(count: Column, i: Column, step: int) -> Column:
        found = F.when(count >= least_words, 0)
        for far in range(1, least_words):
            count = count + F.get(words, i + step * far)
            found = found.when(count >= least_words, far)
        return found

    after = F.transform(words, lambda count, i: i * least_words + others(count, i, 1))
    before = F.transform(words, lambda count, i: i * least_words - others(count, i, -1) * (least_words - 1))
    return F.array_compact(F.array_distinct(F.concat(after, before)))


def _passages(text: Column, least_words: int) -> Column:
    """Every sentence of enough words; a shorter one with those after it, and with those before it, that it takes."""

    def of(all_of: Column) -> Column:
        def passage(span: Column) -> Column:
            first, length = F.call_function("div", span, F.lit(least_words)).cast("int") + 1, span % least_words + 1
            return F.struct(
                F.array_join(F.slice(all_of.text, first, length), " ").alias("text"),
                F.slice(all_of.place, first, length).alias("places"),
            )

        return F.transform(_spans(all_of.words, least_words), passage)

    # As the only element of an array, a value is worked out once instead of at each use.
    columns = F.transform(F.array(_sentences(text)), lambda s: F.struct(s.text.alias("text"), s.words.alias("words"), s.place.alias("place")))
    return F.flatten(F.transform(columns, of))


def _lines(texts: DataFrame, least_words: int, leading_words: int) -> DataFrame:
    """Every passage with its leaf in the tree, words with digits taken as variable."""
    lines = texts.select("doc_id", "source", F.inline(_passages(F.col("text"), least_words)))
    lines = lines.withColumns({"text": _fixed(F.col("text")), "words": _word_count(F.col("text"))})
    ends = F.substring_index("text", " ", leading_words), F.substring_index("text", " ", -LAST_WORDS)
    return lines.withColumn("leaf", F.xxhash64("words", *ends))


def _join(big: DataFrame, small: DataFrame, on: str | list[str], row_bytes: Column, how: str = "inner") -> DataFrame:
    """Join with a table that is broadcast if its rows are known to take little room."""
    size = small.agg(F.sum(row_bytes).alias("bytes")).first().bytes or 0
    return big.join(F.broadcast(small) if size <= BROADCAST_BYTES else small, on, how)


def _recurring(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """The lines whose template an earlier text has."""
    shared = templates.where("first is not null").drop("leaf")
    return _join(lines, shared, "template", F.lit(24)).where("source <> first").select("doc_id", "source", "places")


def _templates(lines: DataFrame, least_texts: int = 2) -> DataFrame:
    """template, its leaf and first: the text with the smallest doc_id, or null when too few texts have the template."""
    texts = F.count_distinct("source") if least_texts > 2 else F.when(F.min("source") < F.max("source"), 2).otherwise(1)
    first = F.when(texts >= least_texts, F.min_by("source", "doc_id")).alias("first")
    return lines.groupBy("template").agg(F.first("leaf").alias("leaf"), first)


def _with_variable_words(lines: DataFrame, many_values: int, agreement: float) -> DataFrame:
    """The lines of leaves in which some words take many values, with those words left out of the template."""
    words = lines.select("leaf", "words", F.posexplode(F.split("text", " ")).alias("at", "word")).distinct()
    varied = words.groupBy("leaf", "words", "at").count().where(F.col("count") >= many_values)
    varied = varied.groupBy("leaf", "words").agg(F.collect_set("at").alias("variable"))
    varied = varied.where(F.size("variable") <= (1 - agreement) * F.col("words")).select("leaf", "variable")
    fixed = F.transform(
        F.split("text", " "), lambda word, at: F.when(F.array_contains("variable", at), VARIABLE).otherwise(word)
    )
    return lines.join(varied, "leaf").select("doc_id", "source", "places", "leaf", F.xxhash64("leaf", fixed).alias("template"))


def recurring_passages(
    documents: DataFrame, least_words: int = 5, leading_words: int = 3, agreement: float = 0.8, many_values: int = 10
) -> DataFrame:
    """Passages whose template occurred in another text with a smaller doc_id.

    Returns doc_id, source (the text's xxhash64) and places (which sentences the passage
    covers). Words with a digit are variable. So is a word in whose place the passages of
    a leaf have ``many_values`` different ones, as long as a share ``agreement`` of the
    words stays fixed; a sentence that differs from another in a word is otherwise one of
    its own. Equal texts count as one, so that each loses the same passages and they
    stay equal. Fewer than ``least_words`` words recur by chance and never count. Null
    and empty texts have no passages; one that only recurs within a text isn't returned.
    """
    texts = documents.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("source"), "text")
    lines = _lines(texts, least_words, leading_words).withColumn("template", F.xxhash64("text"))
    lines = stored(lines, "passages", compression="zstd")
    templates = stored(_templates(lines), "templates")
    found = _recurring(lines, templates)

    # Only leaves with many templates can hold variable words.
    full = templates.groupBy("leaf").count().where(F.col("count") >= many_values).select("leaf")
    full = stored(full, "full-leaves")
    if full.isEmpty():
        return found
    lines = _join(lines, full, "leaf", F.lit(8), "left_semi")
    varied = stored(_with_variable_words(lines, many_values, agreement), "passages-with-variable-words")
    return found.union(_recurring(varied, _templates(varied, many_values)))


def _without(text: Column, places: Column) -> Column:
    """The text without the sentences at the given places, which are in ascending order."""

    def flags(place: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(places, i - 1)).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(False), place - before - 1), F.array(F.lit(True)))

    def mark(piece: Column, gone: Column) -> Column:
        return F.struct(piece.alias("piece"), gone.alias("gone"))

    marked = F.zip_with(_pieces(text), F.flatten(F.transform(places, flags)), mark)
    left = F.transform(F.filter(marked, lambda pair: ~F.coalesce(pair["gone"], F.lit(False))), lambda pair: pair["piece"])

    def joined(pieces: Column) -> Column:
        def with_end(piece: Column, after: Column) -> Column:
            end = F.when(after.line.isNull(), "").when(after.line == piece.line, " ").otherwise("\n")
            return F.concat(piece.text, end)

        return F.array_join(F.zip_with(pieces, F.slice(pieces, 2, F.size(pieces)), with_end), "")

    # As the only element of an array, the sentences left are worked out once instead of at each use.
    return F.transform(F.array(left), joined)[0]


def drop_recurring_lines(documents: DataFrame, **options: float) -> DataFrame:
    """The documents without passages that recur from earlier ones; all columns and rows stay.

    options are those of recurring_passages. A line goes with its last sentence, and a
    text of which nothing is new becomes empty. Copies of a whole text stay equal: to
    keep one of them is for a step that compares documents. n_chars, if there, follows
    the text. A column named dropped_lines is added or replaced: how many sentences
    went, where a line without sentence ends counts as one.
    """
    kept = [name for name in documents.columns if name.lower() != "dropped_lines"]
    places = F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places")
    found = recurring_passages(documents, **options).groupBy("doc_id", "source").agg(places)
    found = stored(found, "recurring-passages")
    rows = documents.select(F.struct(*kept).alias("row"), "doc_id", F.xxhash64("text").alias("source"))
    rows = _join(rows, found, ["doc_id", "source"], 32 + 8 * F.size("places"), "left")
    drops = F.col("places").isNotNull()
    changed = {"text": F.when(drops, _without(F.col("row.text"), F.col("places"))).otherwise(F.col("row.text"))}
    rows = rows.select("row", "places", changed["text"].alias("text"))
    if "n_chars" in kept:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(drops, length).otherwise(F.col("row.n_chars"))
    changed["text"] = F.col("text")
    return rows.select(
        *(changed.get(name, F.col("row")[name]).alias(name) for name in kept),
        F.when(drops, F.size("places")).otherwise(0).alias("dropped_lines"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines and passages that earlier documents have."""
    return drop_recurring_lines(table(spark, folder, "documents").select("doc_id", "text"))
