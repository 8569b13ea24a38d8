"""Find licence notices in texts by ordered signatures, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.exact_dedup import folded
from tallystream.llm.license_rules import GATES, RULES, Rule

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of a text lower-cased in A-Z
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Phrases that always count, whatever overlaps them, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
CERTAINTY = (1.0, 0.9, 0.7, 0.3)  # by level of a rule


def _places(words: Column, rules: Sequence[Rule]) -> Column:
    """Every match of every rule in ``words``: its rule, its matched words and the number of words since the rule's last match.

    Words are each preceded by a space, and a last space follows them.
    """
    table = F.array(*(F.struct(F.lit(k).alias("rule"), F.lit(r.keyword).alias("keyword"), F.lit(rf"(?s)\G(.*?)( (?:{r.signature}))(?= )").alias("pattern")) for k, r in enumerate(rules)))

    def matches(rule: Column) -> Column:
        gaps, found = (F.regexp_extract_all(words, rule["pattern"], F.lit(group)) for group in (1, 2))
        spaces = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
        return F.zip_with(gaps, found, lambda gap, text: F.struct(rule["rule"].alias("rule"), spaces(gap).alias("gap"), spaces(text).alias("size"), F.ltrim(text).alias("words")))

    return F.flatten(F.transform(F.filter(table, lambda rule: F.contains(words, rule["keyword"])), matches))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Licence notices of every document: the id, ``n_words`` and ``notices``, in order of place.

    Words are runs of letters, digits and non-ASCII characters, lower-cased in A-Z.  A notice has
    its ``start`` (number of its first word, from 0), its ``words``, ``label`` and ``certainty``,
    and whether it is one of the ``PHRASES``.  Of notices that lie inside one another, the outer one
    stays if its rule is at least as reliable; equal ones stay by order of the rules.
    Phrases always stay.

    Only texts with one of ``GATES`` are split into words, and a rule is tried only where its
    keyword occurs.  Null, empty and all other texts have no notices.  Rows that repeat an id give
    a row each.  Other columns are ignored.
    """
    phrases = [Rule(label, phrase, phrase, len(CERTAINTY) - 2) for phrase, label in PHRASES.items()]
    rules = [*phrases, *rules]
    text, lower = F.coalesce(F.col("text"), F.lit("")), F.lower("text")
    gated = F.lit(False)
    for gate in GATES:
        gated = gated | F.contains(lower, F.lit(gate))
    words = F.concat(F.lit(" "), F.array_join(F.regexp_extract_all(folded(text), F.lit(WORD), 0), " "), F.lit(" "))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    scanned = texts.select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        F.regexp_count("text", F.lit(ANY_CASE_WORD)).cast("long").alias("n_words"),
        F.when(gated, words).alias("words"),
    ).select("row", "id", "n_words", _places(F.col("words"), rules).alias("places"))

    # One row for each match, and one for each document without any; all of a document's lie together.
    found = scanned.select("row", "id", "n_words", F.posexplode_outer("places").alias("number", "place")).select("row", "id", "n_words", "number", "place.*")
    rule = lambda name: F.get(F.array(*(F.lit(getattr(r, name)) for r in rules)), F.col("rule"))
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "rule").orderBy("number"))
    found = found.repartition("row").withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).withColumn("level", rule("level"))

    # All that can hold a notice come before it in this order.
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), "level", "rule").rowsBetween(Window.unboundedPreceding, -1)
    is_phrase = F.col("rule") < len(phrases)
    reach = [F.max(F.when((F.col("level") <= level) & ~is_phrase, F.col("end"))).over(before) for level in range(len(CERTAINTY))]
    inside = F.coalesce(F.get(F.array(*reach), F.col("level")) >= F.col("end"), F.lit(False))
    certainty = F.get(F.array(*map(F.lit, CERTAINTY)), F.col("level"))
    notice = F.struct(F.col("start").cast("long").alias("start"), "words", rule("label").alias("label"), certainty.alias("certainty"), is_phrase.alias("phrase"))
    stays = F.col("rule").isNotNull() & (is_phrase | ~F.col("inside"))
    return (
        found.withColumn("inside", inside)
        .groupBy("row", "id", "n_words")
        .agg(F.sort_array(F.collect_list(F.when(stays, notice))).alias("notices"))
        .select(F.col("id").alias(id_col), F.coalesce("n_words", F.lit(0)).alias("n_words"), "notices")
    )
