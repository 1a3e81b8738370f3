"""Removal of lines that recur across documents, by a log-template tree.

Lines are parsed to a fixed depth: the number of tokens, then the leading tokens, lead to a leaf.
Numbers are variable fields. In a leaf, lines that agree with its most common line in most
positions are one template, and the positions in which they differ are variable too.

A template that recurs in unrelated documents is boilerplate and goes. Near copies of a document
share its lines as well, so each group of them counts once: a text of which the least common lines
are found in ``c`` texts adds ``1 / c`` to the evidence against its lines. To find edited lines again,
lines are cut into pieces of a few words, and a line is as common as the most common of its pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilstream.llm.tables import store

DEPTH = 3  # leading tokens that lead to a leaf
WORDS, LETTERS = 5, 12  # neighbouring words that make a piece, or characters where words aren't spaced
UNSPACED = 20  # characters for each space in a text, from which on it counts as one without spaces between words
SAMPLE = 6  # pieces by which a line is found again, and which a text needs to stand on its own
OWN_SHARE = 0.2  # of its pieces, which a text needs as well; near copies may have some lines of their own
LONG = 50  # tokens of a line that two unrelated texts hardly share by chance


def _general(line: Column) -> Column:
    """The line without its variable fields."""
    return F.regexp_replace(F.trim(line), "[0-9]+", "0")


def _tokens(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _leaf(line: Column) -> Column:
    return F.xxhash64(_tokens(line), F.substring_index(line, " ", DEPTH))


def cut_lines(docs: DataFrame, text: Column) -> DataFrame:
    """``content``, the hash of a text, and ``line``, each of its lines but blank ones, without variable fields.

    Texts of equal hashes would only count as one and share the list of lines to drop.
    """
    # Texts are hashed before they are cut, else they would be hashed again for each line.
    return (docs.filter(text.isNotNull()).select(F.xxhash64(text).alias("content"), F.split(text, "\n").alias("lines"))
            .select("content", F.explode("lines").alias("line")).filter("trim(line) <> ''")
            .select("content", _general(F.col("line")).alias("line")))


def pieces(text: Column, sample: int) -> Column:
    """The ``sample`` lowest hashes of pieces of the text, by and large the same ones in an edited text.

    A piece is a few neighbouring words. Scripts that don't space their words are cut into characters.
    """
    lower = F.lower(text)

    def of(units: Column, n: int) -> Column:
        # The outer function binds the units, which would else be cut again for every piece.
        joined = lambda u: F.slice(F.transform(u, lambda first, i: F.xxhash64(first, *[F.get(u, i + k) for k in range(1, n)])),
                                   F.lit(1), F.greatest(F.size(u) - (n - 1), F.lit(1)))
        return F.get(F.transform(F.array(units), joined), 0)

    spaced = F.length(text) < UNSPACED * _tokens(text)
    every = F.when(spaced, of(F.split(lower, " "), WORDS)).otherwise(of(F.split(lower, ""), LETTERS))
    return F.slice(F.sort_array(F.array_distinct(every)), 1, sample)


def _needed(tokens: Column) -> Column:
    """Unrelated texts that make a line of so many tokens boilerplate: 2 for long lines, 4 for others, up to 20 for a word."""
    return F.when(tokens >= LONG, 2.0).otherwise(F.greatest(F.lit(4.0), 20 / tokens))


def _weigh(lines: DataFrame) -> DataFrame:
    """``content, template, leaf, tokens`` of all lines and ``weight``, what their text counts as evidence."""
    pieces = lines.select("content", "template", F.explode("pieces").alias("piece"))
    common = (pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("a"), F.max("content").alias("b"))
              .filter("a < b").select("piece", "n"))
    found = pieces.join(common, "piece").select("content", "template", "n", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("leaf", "long"), ("tokens", "int"), ("k", "int"))])
    every = lines.select("content", "template", F.lit(1).cast("long").alias("n"), "leaf", "tokens", F.size("pieces").alias("k"))
    per_line = (every.unionByName(found).repartition("content").groupBy("content", "template")
                .agg(F.max("n").alias("n"), F.max("k").alias("k"), F.max("leaf").alias("leaf"), F.max("tokens").alias("tokens")))
    per_text = per_line.groupBy("content").agg(F.sort_array(F.collect_list(F.struct("n", "k", "template", "leaf", "tokens"))).alias("lines"),
                                                 F.sum("k").alias("pieces"))
    # The least common lines that have enough pieces together say how many near copies there are. In a
    # text with fewer pieces its most common line does.
    so_far = lambda k, n: F.struct(k, n).cast("struct<k: int, n: long>")
    enough = F.greatest(F.lit(SAMPLE), OWN_SHARE * F.col("pieces"))
    least = F.aggregate("lines", so_far(F.lit(0), F.lit(1)), lambda a, x: F.when(a["k"] >= enough, a).otherwise(
        so_far(a["k"] + x["k"], x["n"])))
    return per_text.select("content", (1 / least["n"]).alias("weight"), F.inline("lines")).select("content", "template", "leaf", "tokens", "weight")


def _recurring(lines: DataFrame, key: str) -> DataFrame:
    """Keys whose lines occur in enough unrelated texts."""
    found = lines.groupBy(key).agg(F.sum("weight").alias("texts"), F.max("tokens").alias("tokens"))
    return found.filter(F.col("texts") > _needed(F.col("tokens")) - 0.01).select(key)


def drop_recurring_lines(docs: DataFrame, agreement: float = 0.7, text_column: str = "text") -> DataFrame:
    """Return ``docs`` with boilerplate lines taken out of the text, and ``lines_dropped`` (int).

    A line goes if its template recurs in unrelated documents, in two if it is long and in more the
    shorter it is; all its occurrences go. Blank lines stay. Other lines keep their order and their
    exact text. A null text stays null, an empty one empty, and a text of which nothing is left
    becomes empty. Repeated rows are treated alike and all returned; the other columns, whatever
    their names, are untouched, except that a column ``lines_dropped`` is replaced.
    """
    text = F.col(text_column)
    lines = F.split(text, "\n")
    per_line = cut_lines(docs, text)
    line = F.col("line")
    narrow = store(per_line.select("content", F.xxhash64(line).alias("template"), _leaf(line).alias("leaf"),
                                   _tokens(line).alias("tokens"), pieces(line, SAMPLE).alias("pieces")).distinct(), "line-pieces")
    narrow = store(_weigh(narrow), "line-templates")

    exact = _recurring(narrow, "template")

    # Leaves that hold several different lines of enough texts: their most common line is the template's seed.
    leaves = (narrow.groupBy("leaf", "template").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("texts"), F.max("tokens").alias("tokens"))
              .groupBy("leaf").agg(F.count(F.lit(1)).alias("kinds"), F.sum("texts").alias("texts"), F.max("tokens").alias("tokens"),
                                   F.max_by("template", F.struct("n", "template")).alias("seed"))
              .filter((F.col("kinds") > 1) & (F.col("texts") > _needed(F.col("tokens")) - 0.01)).select("leaf", "seed"))
    leaves = store(leaves, "line-seeds")
    wanted = store(per_line.select(_leaf(line).alias("leaf"), F.xxhash64("line").alias("template"), "line")
                   .join(leaves, "leaf").groupBy("leaf", "seed", "template").agg(F.first("line").alias("line")), "line-leaves")
    seeds = wanted.filter("template = seed").select("leaf", F.col("line").alias("seed_line"))
    same = F.size(F.filter(F.zip_with(F.split("line", " "), F.split("seed_line", " "), lambda a, b: a == b), lambda x: x))
    alike = wanted.join(seeds, "leaf").filter(same >= agreement * _tokens(F.col("line"))).select("leaf", "template")
    members = (narrow.join(alike, ["leaf", "template"], "left_semi").groupBy("leaf", "content")
               .agg(F.max("weight").alias("weight"), F.max("tokens").alias("tokens")))
    general = alike.join(_recurring(members, "leaf"), "leaf", "left_semi").select("template")

    dropped = exact.unionByName(general).distinct()
    per_text = (narrow.join(dropped, "template").groupBy("content").agg(F.collect_set("template").alias("_dropped")))
    keyed = docs.drop("lines_dropped").withColumn("_content", F.xxhash64(text))
    joined = keyed.join(per_text.withColumnRenamed("content", "_content"), "_content", "left")
    kept = F.filter(lines, lambda x: ~F.array_contains("_dropped", F.xxhash64(_general(x))))
    joined = joined.withColumn("_content", F.when(F.col("_dropped").isNotNull(), kept))
    kept = F.col("_content")
    return (joined.withColumn("lines_dropped", F.when(kept.isNull(), 0).otherwise(F.size(lines) - F.size(kept)))
            .withColumn(text_column, F.when(kept.isNull(), text).otherwise(F.array_join(kept, "\n")))
            .select(*[f"`{c}`" for c in keyed.columns if c != "_content"], "lines_dropped"))
