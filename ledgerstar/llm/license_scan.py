"""Find licence statements in documents with ordered signature rules.

Text is normalised to words once.  A rule's regular expression runs only where one of its
keywords occurs, so the hundreds of patterns cost nothing on ordinary text.  Where matches
overlap, a match inside another of the same or a higher priority is suppressed.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.license_rules import GATES, PHRASES, Rule, all_rules

#: Runs of characters between words: ASCII other than digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

MATCH = "struct<first:int,end:int,priority:int,label:string,confidence:double,phrase:boolean>"
RULES = "array<struct<label:string,keywords:array<string>,pattern:string,priority:int,confidence:double,phrase:boolean>>"

# Matches start and end at spaces, and words hold no control characters.  So marks put around
# each match end up on its first and last word, whose places among the words are its bounds.
MATCHES_OF_RULE = f"""
flatten(transform(
  array(split(regexp_replace(words, r.pattern, '\\u0001$0\\u0002'), ' ')),
  marked -> zip_with(
    filter(transform(marked, (w, i) -> if(startswith(w, '\\u0001'), i - 1, null)), i -> i is not null),
    filter(transform(marked, (w, i) -> if(endswith(w, '\\u0002'), i, null)), i -> i is not null),
    (first, end) -> cast(struct(first, end, r.priority, r.label, r.confidence, r.phrase) as {MATCH}))))
"""

ALL_MATCHES = f"""
array_sort(flatten(transform(
  filter(rules, r -> exists(r.keywords, k -> contains(words, concat(' ', k))) and words rlike r.pattern),
  r -> {MATCHES_OF_RULE})),
  (a, b) -> case
    when a.first != b.first then a.first - b.first
    when a.end != b.end then b.end - a.end
    when a.priority != b.priority then b.priority - a.priority
    when a.label < b.label then -1 when a.label > b.label then 1 else 0 end)
"""

#: Matches are gone through in runs of this many: appending to an array copies it.
RUN = 256

# In order of start, a match lies inside an earlier one exactly if that one ends no sooner;
# the furthest end so far, kept for each priority and all above it, therefore decides.
KEPT_MATCHES = f"""
flatten(transform(aggregate(
  sequence(0, size(matches) div {RUN}),
  array(struct(0 as any_end, 0 as grant_end, 0 as exact_end, cast(array() as array<{MATCH}>) as kept)),
  (runs, i) -> concat(runs, array(aggregate(
    slice(matches, i * {RUN} + 1, {RUN}),
    struct(
      element_at(runs, -1).any_end as any_end, element_at(runs, -1).grant_end as grant_end,
      element_at(runs, -1).exact_end as exact_end, cast(array() as array<{MATCH}>) as kept),
    (s, m) -> struct(
      greatest(s.any_end, m.end) as any_end,
      if(m.priority >= 2, greatest(s.grant_end, m.end), s.grant_end) as grant_end,
      if(m.priority >= 3, greatest(s.exact_end, m.end), s.exact_end) as exact_end,
      if(m.end > case m.priority when 1 then s.any_end when 2 then s.grant_end else s.exact_end end,
         concat(s.kept, array(m)), s.kept) as kept))))), run -> run.kept))
"""


def rule_table(rules: Iterable[Rule], phrases: Mapping[str, str]) -> Column:
    """The rules as one constant array column; phrases become rules of the highest priority."""
    rows = [
        dict(rule._asdict(), pattern=f"(?<= )(?:{rule.pattern})(?= )", phrase=False) for rule in rules
    ] + [
        {"label": label, "keywords": [phrase], "pattern": f"(?<= ){phrase}(?= )", "priority": 3, "confidence": 0.8, "phrase": True}
        for phrase, label in phrases.items()
    ]
    return F.from_json(F.lit(json.dumps(rows)), RULES)


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Iterable[Rule] | None = None,
    phrases: Mapping[str, str] = PHRASES,
    gates: Sequence[str] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_words``, ``matches``, ``detections``.

    ``matches`` holds every place where a rule matches, ``detections`` those that no match of
    the same or a higher priority contains.  Both give words from ``first`` up to ``end``.
    ``gates`` are strings of which every match holds one; without them, and with rules or
    phrases of the caller's own, every text is searched for every rule's keywords.
    Null and empty texts have no words and empty arrays; other columns of ``docs`` are ignored;
    repeated rows are scanned and returned as often as they occur.  Texts are scanned whole, in
    time that grows with their length.
    """
    if gates is None and rules is None and phrases is PHRASES:
        gates = GATES
    rules = all_rules() if rules is None else list(rules)
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(
        F.col(id_col), F.trim(F.regexp_replace(text, BETWEEN_WORDS, " ")).alias("spaced")
    ).select(
        id_col,
        F.when(F.col("spaced") == "", 0)
        .otherwise(F.length("spaced") - F.length(F.replace("spaced", F.lit(" "), F.lit(""))) + 1)
        .cast("long")
        .alias("n_words"),
        # Only texts that may match go on; the others need no lower-casing by letter.
        F.when(_any_of(F.lower("spaced"), gates), F.concat(F.lit(" "), F.translate("spaced", UPPER, LOWER), F.lit(" "))).alias("words"),
    )
    none = F.expr(f"cast(array() as array<{MATCH}>)")
    return (
        words.withColumn("rules", rule_table(rules, phrases))
        .select(id_col, "n_words", F.when(F.col("words").isNotNull(), F.expr(ALL_MATCHES)).otherwise(none).alias("matches"))
        .select(id_col, "n_words", "matches", F.expr(KEPT_MATCHES).alias("detections"))
    )


def _any_of(text: Column, parts: Sequence[str] | None) -> Column:
    found = F.lit(parts is None)
    for part in parts or ():
        found = found | F.contains(text, F.lit(part))
    return found
