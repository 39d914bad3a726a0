"""Spelling variants: words that differ from a more common one by a single character.

1. Frequent words are counted over all texts.
2. Words that are one inserted, deleted or replaced character apart agree either in their
   first half or in their second half. So every word is spelled forwards and backwards,
   and the search starts in the middle, at the node of a trie that its first half names.
3. The trie is a table with one row per node, holding its edges. A frontier of states
   (word, rest of it, node, edits made) is joined with that table level by level: a state
   follows the edge of its next character, and one without an edit also every edge that
   replaces this character, and the edges of a word that lacks it. An edge below which
   only one word is left ends the search: that word is a neighbour or not. The frontier
   is empty once no two words share a longer beginning.
4. A word's form is its most common neighbour, if that is common enough. Forms are
   followed to their ends by doubling steps.

No table is ever gathered in one place, and hot beginnings of words are split by adaptive
joins. Null and empty texts have no words; repeated rows count each time. Without
frequent words the result is empty. Words may have any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.sources.storage import discard, only_result, stable

LETTERS = r"A-Za-zÀ-ÿ"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: First characters of words spelled forwards and backwards, which keep their tries apart.
FORWARDS, BACKWARDS = ">", "<"
LONGEST = (1 << 31) - 1


def words_of(documents: DataFrame, shortest: int = 1) -> DataFrame:
    """``doc_id`` and ``word`` of every run of at least ``shortest`` letters, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{shortest},}})"), F.lit(1))
    return documents.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", UPPER, UPPER.lower()).alias("word"))


def frequent_words(words: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """``word`` and its number ``n`` of occurrences."""
    return words.where(F.char_length("word") >= shortest).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest)


def _spelled(words: DataFrame) -> DataFrame:
    """Every word forwards and backwards, cut in the middle."""
    half = F.floor(F.char_length("word") / 2).cast("int")
    both = F.array(
        F.struct(F.concat(F.lit(FORWARDS), "word").alias("spelled"), half.alias("half")),
        F.struct(F.concat(F.lit(BACKWARDS), F.reverse("word")).alias("spelled"),
                 (F.char_length("word") - half).alias("half")))
    return words.select(F.inline(both))


def _nodes(spelled: DataFrame) -> DataFrame:
    """Every node below which several words are left, with its ``edges``: a character (none
    where a word ends) and the ``only`` word below it, or null if there are more."""
    length = F.char_length("spelled") - 1
    places = F.sequence(F.floor(length / 2).cast("int") + 1, length + 1)
    steps = spelled.select("spelled", F.explode(places).alias("at"))
    edges = steps.groupBy(
        F.expr("left(spelled, at)").alias("node"), F.expr("substr(spelled, at + 1, 1)").alias("next")).agg(
        F.count(F.lit(1)).alias("n"), F.min("spelled").alias("only"))
    edge = F.struct("next", F.when(F.col("n") == 1, F.col("only")).alias("only"))
    return edges.groupBy("node").agg(F.sum("n").alias("n"), F.collect_list(edge).alias("edges")).where("n > 1").drop("n")


def _moves() -> Column:
    """The states that follow from one state at its node."""
    node, rest = F.col("node"), F.col("rest")
    first, after = F.substring(rest, 1, 1), F.substring(rest, 2, LONGEST)

    def state(left: Column, edge: Column, edits: int) -> Column:
        return F.struct(left.alias("rest"), F.concat(node, edge["next"]).alias("node"), F.lit(edits).alias("edits"),
                        edge["only"].alias("only"))

    def along(left: Column, edits: int) -> Column:
        """Follow the edge of the first character of ``left``."""
        return F.transform(F.filter("edges", lambda e: e["next"] == F.substring(left, 1, 1)),
                           lambda e: state(F.substring(left, 2, LONGEST), e, edits))

    # Of two words that differ in one place, only the one with the greater character looks for the other.
    replaced = F.transform(F.filter("edges", lambda e: (e["next"] != "") & (e["next"] < first)),
                           lambda e: state(after, e, 1))
    unedited = F.filter(along(rest, 0), lambda s: s["only"].isNull())
    return F.when(F.col("edits") == 1, along(rest, 1)).when(rest != "", F.concat(unedited, replaced, along(after, 1)))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``other``) of distinct words one edit apart, in both directions."""
    spelled = stable(_spelled(words))
    nodes = stable(_nodes(spelled))
    frontier = spelled.select(
        "spelled", F.expr("substr(spelled, half + 2)").alias("rest"), F.expr("left(spelled, half + 1)").alias("node"),
        F.lit(0).alias("edits"))
    found = []
    while True:
        moved = stable(frontier.join(nodes, "node").select("spelled", F.inline(_moves())).where(
            F.col("only").isNull() | ((F.col("edits") == 1) & (F.col("only") == F.concat("node", "rest")))))
        if moved.isEmpty():
            break
        found.append(stable(moved.where("only IS NOT NULL").select("spelled", "only")))
        frontier = stable(moved.where("only IS NULL").drop("only"))
        discard(moved)
    pairs = spelled.select("spelled", F.col("spelled").alias("only")).limit(0)
    for part in found:
        pairs = pairs.union(part)
    plain = lambda c: F.when(F.startswith(c, F.lit(FORWARDS)), F.substring(c, 2, LONGEST)).otherwise(
        F.reverse(F.substring(c, 2, LONGEST)))
    one, other = plain(F.col("spelled")), plain(F.col("only"))
    both = F.array(F.struct(one.alias("word"), other.alias("other")), F.struct(other.alias("word"), one.alias("other")))
    return pairs.select(F.inline(both)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last form that it leads to, for words that have a form."""
    roots = stable(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stable(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if moved.where("next IS NOT NULL").isEmpty():
            return roots
        roots = moved.drop("next")


@only_result
def variants(words: DataFrame, shortest: int = 6, fewest: int = 5, times: int = 5) -> DataFrame:
    """Group the spelling variants among ``words`` (a row per occurrence, column ``word``).

    Per word of at least ``shortest`` characters and ``fewest`` occurrences: ``form`` (the most
    common word one edit away, if at least ``times`` as common; ties go to the least), ``root``
    (where following forms ends), ``n``, the number ``n_near`` of words one edit away, and ``form_n``."""
    counted = stable(frequent_words(words, shortest, fewest))
    others = counted.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = F.min_by(F.struct("other", "other_n"), F.struct(-F.col("other_n"), "other"))
    near = near_words(counted).join(others, "other").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = F.col("best.other_n") >= times * F.col("n")
    found = stable(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, F.col("best.other")).alias("form"), F.when(common, F.col("best.other_n")).alias("form_n")))
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
