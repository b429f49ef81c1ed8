"""Classify free text using a table of prioritized keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.functions import labels
from notegauge.operators.joins import lookup
from notegauge.sources.scratch import materialize

# A keyword's anchor is its longest prefix with one of these lengths.
_ANCHOR_WIDTHS = (8, 4, 2, 1, 0)


class KeywordMatcher:
    """Find the keyword with the lowest priority value in a text, by case-insensitive literal match.

    Up to ``most_inline`` keywords are inlined into a single expression, so the texts are never
    shuffled. For longer lists, a join on keyword prefixes (anchors) finds the candidates for each
    text, and only those are checked. Both strategies give the same result.
    """

    def __init__(
        self, keywords: DataFrame, keyword: str, priority: str, most_inline: int = 256
    ) -> None:
        self._keywords = keywords.select(
            F.lower(keyword).alias("keyword"),
            F.col(priority).cast("bigint").alias("priority"),
        )
        rules = self._keywords.orderBy("priority").take(most_inline + 1)
        self._rules = rules if len(rules) <= most_inline else None

    def match(self, texts: DataFrame, key: str) -> DataFrame:
        """Replace the ``text`` column with the matched ``priority``, or null if nothing matches.

        Rows with the same ``key`` must have the same text.
        """
        texts = texts.withColumn("text", F.lower("text"))
        if self._rules is not None:
            priority = labels.map_by_keyword("text", self._rules).cast("bigint")
            return texts.withColumn("priority", priority).drop("text")
        matching_rules = F.filter(
            "_candidates", lambda rule: F.contains("text", rule["keyword"])
        )
        with_candidates = lookup(texts, materialize(self._candidates(texts, key)), key)
        matched = with_candidates.withColumn(
            "priority", F.array_min(matching_rules["priority"])
        )
        return matched.drop("text", "_candidates")

    def _candidates(self, texts: DataFrame, key: str) -> DataFrame:
        """Return the keywords whose anchor occurs in each key's text, without shuffling texts."""
        anchor_width = labels.case_when(
            (F.length("keyword") >= width, width) for width in _ANCHOR_WIDTHS
        )
        anchored_keywords = self._keywords.withColumn(
            "anchor", F.left("keyword", anchor_width)
        )
        widths = anchored_keywords.agg(F.collect_set(F.length("anchor"))).first()[0]
        # The lookahead allows overlapping matches, so an n-gram starts at every character.
        ngrams = [
            F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{width}}}))"))
            for width in widths
        ]
        anchors = F.explode(F.array_distinct(F.concat(*ngrams))).alias("anchor")
        candidate_pairs = lookup(
            texts.select(key, anchors), anchored_keywords, "anchor", "inner"
        )
        rules = F.collect_set(F.struct("priority", "keyword"))
        return candidate_pairs.groupBy(key).agg(rules.alias("_candidates"))
