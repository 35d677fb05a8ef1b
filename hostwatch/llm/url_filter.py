"""URL filtering by host and path rules, and by a weighted vocabulary of unwanted terms.

Each term has a weight. A URL that no rule fits is rejected when the weights of its different terms add up to 1: one strict term
(weight 1 or more) is enough, of soft ones it takes several. An Aho-Corasick automaton finds all terms in one pass; a term
counts only where no letter or digit stands directly before or after it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache, reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A small vocabulary to start with. Larger ones, in any language, come from a table (see read_terms).
TERMS = dict.fromkeys((
    "adult", "casino", "escort", "hentai", "jackpot", "malware", "nude", "phishing", "porn", "sex", "viagra", "warez", "xxx"), 1.0) | dict.fromkeys((
        "ads", "bet", "bets", "betting", "bonus", "cheap", "click", "crack", "farm", "free", "loan", "loans", "pills", "poker", "promo",
        "spam", "track", "tracker", "win"), 0.5)
#: Terms that a vocabulary may have, as every task holds all of them.
MOST_TERMS = 1_000_000


class Rule(NamedTuple):
    """Allows or blocks a host with its subdomains, for paths that start with path."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both are empty if the URL is null or has no ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def read_terms(table: DataFrame, most: int = MOST_TERMS) -> dict[str, float]:
    """A vocabulary from a table with the columns term and weight. Terms are put in lower case, and of those that repeat the highest
    weight counts; empty and null ones, and weights of 0 or less, are left out. Too large a table is an error."""
    rows = table.where("term <> '' AND weight > 0").groupBy(F.lower("term").alias("term")).agg(F.max("weight").cast("double").alias("weight"))
    terms = {r["term"]: r["weight"] for r in rows.limit(most + 1).collect()}
    if len(terms) > most:
        raise ValueError(f"a vocabulary of more than {most} terms")
    return terms


@lru_cache(maxsize=4)
def _automaton(terms: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in terms:
        automaton.add_word(term, (term, weight))
    if terms:
        automaton.make_automaton()
    return automaton


def find_terms(url: str, automaton: ahocorasick.Automaton) -> dict[str, float]:
    """The different terms, with their weights, that stand in a lower-cased URL as words of their own."""
    found = {}
    for end, (term, weight) in automaton.iter(url) if len(automaton) else ():
        before, after = url[end - len(term):end - len(term) + 1] if end >= len(term) else "", url[end + 1:end + 2]
        if not (before.isalnum() or after.isalnum()):
            found[term] = weight
    return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", terms: Mapping[str, float] = TERMS) -> DataFrame:
    """Add host, path, rule, strict_terms, soft_terms (how many different ones) and verdict (allow or block) to pages.

    Of the rules that fit, the longest decides; without one, the vocabulary does. A null URL, or one without ``://``, has an
    empty host, fits no rule and is judged by its terms. Every row is judged alone; columns with the new names are replaced.
    """
    spread = pages.sparkSession.sparkContext.broadcast(tuple(terms.items()))

    @F.pandas_udf("strict int, soft int, weight double")
    def judge(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _automaton(spread.value)
        for part in urls:
            found = [find_terms(u, known).values() for u in part]
            strict = [sum(w >= 1 for w in x) for x in found]
            yield pd.DataFrame({"strict": strict, "soft": [len(x) - n for x, n in zip(found, strict)], "weight": [float(sum(x)) for x in found]})

    host, path = url_parts(F.col(url_col))
    parts = pages.withColumns({"_terms": judge(F.lower(F.coalesce(F.col(url_col), F.lit("")))), "_host": host, "_path": path})

    def choose(other: Column, rule: Rule) -> Column:
        fits = ((F.col("_host") == rule.host) | F.endswith("_host", F.lit("." + rule.host))) & F.startswith("_path", F.lit(rule.path))
        return F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(other)

    by_length = sorted(rules, key=lambda r: len(r.host + r.path))
    chosen = reduce(choose, by_length, F.lit(None).cast("struct<rule:string,verdict:string>"))
    # Weights such as a third of 1 may add up to slightly less.
    unwanted = F.col("_terms.weight") >= 1 - 1e-9
    return (parts.withColumn("_rule", chosen).withColumns({
        "host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_rule.rule"),
        "strict_terms": F.col("_terms.strict"), "soft_terms": F.col("_terms.soft"),
        "verdict": F.coalesce("_rule.verdict", F.when(unwanted, "block").otherwise("allow"))})
        .drop("_terms", "_host", "_path", "_rule"))
